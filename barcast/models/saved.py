"""Models stored as table rows and scored with native Spark expressions."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, posexplode, row_number

from barcast.functions.numeric import double, total
from barcast.models.base import Model
from barcast.models.preprocessing import Preprocessing

LIVE_MODEL = "linear_live"


@dataclass(frozen=True)
class LinearModel(Model):
    """A model whose margin is an intercept plus a weighted sum of the scaled features."""

    preprocessing: Preprocessing
    intercept: float
    weights: Sequence[float]

    @classmethod
    def constant(cls, preprocessing: Preprocessing, prediction: int) -> "LinearModel":
        """Create a model that makes the same prediction for every row."""
        return cls(
            preprocessing,
            1.0 if prediction else -1.0,
            [0.0] * len(preprocessing.features),
        )

    def with_margin(self, df: DataFrame) -> DataFrame:
        slots = zip(self.weights, self.preprocessing.inputs(), strict=True)
        weighted_sum = total(f"{double(weight)} * {expr}" for weight, expr in slots)
        return df.withColumn(
            "margin", F.expr(f"{double(self.intercept)} + {weighted_sum}")
        )


@dataclass(frozen=True)
class TreeEnsemble(Model):
    """A model whose margin is an intercept plus each tree's leaf value for the scaled features."""

    preprocessing: Preprocessing
    intercept: float
    trees: Sequence[Mapping[int, Row]]

    def with_margin(self, df: DataFrame) -> DataFrame:
        inputs = enumerate(self.preprocessing.inputs(), 1)
        slot_cols = {
            f"_slot{slot}": F.expr(f"coalesce({expr}, 0D)") for slot, expr in inputs
        }
        # The trees would not all fit in the single method that whole-stage codegen produces. A
        # lambda forces Spark to compile this projection separately, as many small methods.
        intercept = (
            f"aggregate(array(0), {double(self.intercept)}, (start, unused) -> start)"
        )
        margin = _balanced_sum([intercept, *map(_tree_sql, self.trees)])
        return (
            df.withColumns(slot_cols)
            .withColumn("margin", F.expr(margin))
            .drop(*slot_cols)
        )


def _tree_sql(nodes: Mapping[int, Row], number: int = 0) -> str:
    node = nodes[number]
    if node.leaf_value is not None:
        return double(node.leaf_value)
    left = _tree_sql(nodes, node.left_no)
    right = _tree_sql(nodes, node.right_no)
    return f"IF(_slot{node.slot} <= {double(node.threshold)}, {left}, {right})"


def _balanced_sum(terms: Sequence[str]) -> str:
    """Build a balanced sum expression; chaining thousands of terms would overflow Spark's stack."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return total([_balanced_sum(terms[:mid]), _balanced_sum(terms[mid:])])


def _model_from_row(row: Row) -> Model:
    preprocessing = Preprocessing(row.features, row.means, row.scales)
    if row.model_kind == "linear":
        return LinearModel(preprocessing, row.intercept, row.weights)
    if row.model_kind != "trees":
        raise ValueError(
            f"model {row.model_name!r} is of unknown kind {row.model_kind!r}"
        )
    trees = defaultdict(dict)
    for node in row.nodes:
        trees[node.tree_no][node.node_no] = node
    return TreeEnsemble(
        preprocessing, row.intercept, [trees[tree_no] for tree_no in sorted(trees)]
    )


def load_models(models_df: DataFrame) -> dict[str, Model]:
    """Load every model from a table of saved models, keyed by name."""
    return {row.model_name: _model_from_row(row) for row in models_df.collect()}


def load_model(models_df: DataFrame, name: str = LIVE_MODEL) -> Model:
    """Load one model by name from a table of saved models."""
    models = load_models(models_df.filter(col("model_name") == name))
    if not models:
        raise LookupError(f"there is no saved model named {name!r}")
    return models[name]


def gain_importances(models_df: DataFrame) -> DataFrame:
    """Rank each tree model's features by their fraction of the model's total split gain."""

    def sum_gain_sql(nodes: str) -> str:
        return f"aggregate({nodes}, 0D, (gain, node) -> gain + coalesce(node.gain, 0D))"

    feature_gain = sum_gain_sql("filter(nodes, node -> node.slot = index + 1)")
    importance = f"coalesce(try_divide({feature_gain}, {sum_gain_sql('nodes')}), 0D)"
    importances_df = (
        models_df.filter("model_kind = 'trees'")
        .select("model_name", "nodes", posexplode("features").alias("index", "feature"))
        .selectExpr(
            "model_name", "feature", "index + 1 AS slot", f"{importance} AS importance"
        )
    )
    rank_window = Window.partitionBy("model_name").orderBy(desc("importance"), "slot")
    return importances_df.withColumn("rank", row_number().over(rank_window))
