"""The model interface used by scoring jobs, independent of how a model was fitted or stored."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get

from barcast.models.preprocessing import Preprocessing
from barcast.session import limit_codegen_method_size


class Model(ABC):
    """Base class for a classifier and its preprocessing."""

    preprocessing: Preprocessing

    @property
    def features(self) -> list[str]:
        """The names of the model's raw input features, in the order expected in a request."""
        return list(self.preprocessing.features)

    @abstractmethod
    def with_margin(self, df: DataFrame) -> DataFrame:
        """Add a ``margin`` column, which is positive where the model predicts a price increase."""

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``margin``, ``prediction`` and ``signal`` to rows of raw features, without a shuffle.

        All three are null if any of the model's features is null. Supports streaming DataFrames.
        """
        limit_codegen_method_size(df.sparkSession)
        all_not_null = " AND ".join(f"`{name}` IS NOT NULL" for name in self.features)
        return (
            self.with_margin(df)
            .withColumn("margin", expr(f"IF({all_not_null}, margin, NULL)"))
            .withColumn("prediction", expr("int(nanvl(margin, 0D) > 0)"))
            .withColumn("signal", expr("elt(prediction + 1, 'DOWN', 'UP')"))
        )

    def score_vectors(self, df: DataFrame, features_col: str = "features") -> DataFrame:
        """Apply ``score`` to rows whose raw features are stored in a single array column."""
        columns = {
            name: get(features_col, index) for index, name in enumerate(self.features)
        }
        return self.score(df.withColumns(columns)).drop(*columns)
