"""Fitted model wrappers, and persistence of a model and its preprocessing as one bundle."""

from dataclasses import asdict, dataclass

from pyspark.ml import classification as mllib
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barcast.models.base import Model
from barcast.models.preprocessing import Preprocessing
from barcast.models.saved import LinearModel
from barcast.sources.versions import VersionLog

INPUT_COLUMN = "_inputs"
_VOTES_COLUMN = "_votes"


def input_array(preprocessing: Preprocessing, scaled: bool) -> Column:
    """Build the array of preprocessed features used for both training and scoring.

    Vectors cannot hold nulls, so nulls are filled with zero. The fill values never affect the
    output, because rows with null features get a null score.
    """
    exprs = ", ".join(f"coalesce({expr}, 0D)" for expr in preprocessing.inputs(scaled))
    return F.expr(f"array({exprs})")


def input_vector(preprocessing: Preprocessing, scaled: bool) -> Column:
    """Return ``input_array`` as an MLlib vector column."""
    return array_to_vector(input_array(preprocessing, scaled)).alias(INPUT_COLUMN)


@dataclass(frozen=True)
class MLlibModel(Model):
    """A fitted MLlib classifier that applies the same preprocessing in scoring as in training."""

    preprocessing: Preprocessing
    fitted: mllib.ProbabilisticClassificationModel
    scaled: bool

    def with_margin(self, df: DataFrame) -> DataFrame:
        output_params = {
            self.fitted.rawPredictionCol: _VOTES_COLUMN,
            self.fitted.probabilityCol: "",
            self.fitted.predictionCol: "",
        }
        assembled_df = df.select("*", input_vector(self.preprocessing, self.scaled))
        raw_prediction = col(_VOTES_COLUMN)
        return (
            self.fitted.transform(assembled_df, output_params)
            .withColumn(_VOTES_COLUMN, vector_to_array(raw_prediction))
            .withColumn("margin", raw_prediction[1] - raw_prediction[0])
            .drop(INPUT_COLUMN, _VOTES_COLUMN)
        )


type Fitted = LinearModel | MLlibModel


def save_bundle(spark: SparkSession, model: Fitted, path: str) -> None:
    """Publish the model, selected features, scaler and clip bounds, replacing any earlier bundle."""
    versions = VersionLog(spark, path)
    manifest = {"preprocessing": asdict(model.preprocessing)}
    if isinstance(model, LinearModel):
        manifest |= {"intercept": model.intercept, "weights": model.weights}
    else:
        folder = versions.fresh_folder()
        model.fitted.save(f"{path}/{folder}")
        manifest |= {
            "class": type(model.fitted).__name__,
            "folder": folder,
            "scaled": model.scaled,
        }
    versions.publish(manifest)


def is_bundle(spark: SparkSession, path: str) -> bool:
    """Return whether a bundle has been published at ``path``."""
    return "preprocessing" in (VersionLog(spark, path).current() or {})


def load_bundle(spark: SparkSession, path: str) -> Fitted:
    """Load the latest bundle at ``path``. No training data is needed."""
    manifest = VersionLog(spark, path).current()
    if manifest is None:
        raise FileNotFoundError(f"no finished bundle at {path}")
    preprocessing = Preprocessing(**manifest["preprocessing"])
    if "weights" in manifest:
        return LinearModel(preprocessing, manifest["intercept"], manifest["weights"])
    fitted = getattr(mllib, manifest["class"]).load(f"{path}/{manifest['folder']}")
    return MLlibModel(preprocessing, fitted, manifest["scaled"])
