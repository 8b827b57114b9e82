"""Export fitted parameters in MLlib's persistence format so MLlib can score and save the model."""

import json

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barcast.sources.scratch import create_scratch_folder

NODE_SCHEMA = (
    "id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, "
    "gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>"
)
_TREE_SCHEMA = "treeID int, metadata string, weights double"


def build_mllib_model(
    kind: type[Model],
    estimator: Estimator,
    tables: dict[str, DataFrame],
    **extra_metadata,
) -> Model:
    """Build an MLlib classification model from ``estimator``'s params and the data in ``tables``."""
    spark = tables["data"].sparkSession
    model_dir = create_scratch_folder(spark)
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    metadata = _metadata_json(
        spark,
        f"classification.{kind.__name__}",
        estimator.uid,
        params,
        **extra_metadata,
    )
    spark.range(0, 1, 1, 1).select(lit(metadata)).write.text(f"{model_dir}/metadata")
    for name, df in tables.items():
        df.write.parquet(f"{model_dir}/{name}")
    return kind.load(model_dir)


def ensemble_tables(
    spark: SparkSession, tree_class: str, trees: list[list[tuple]], weights: list[float]
) -> dict[str, DataFrame]:
    """Build an ensemble's MLlib tables from each tree's ``NODE_SCHEMA`` rows and weight."""
    nodes = [(tree_id, node) for tree_id, tree in enumerate(trees) for node in tree]
    tree_metadata = [
        (tree_id, _metadata_json(spark, tree_class, f"tree{tree_id}", {}), weight)
        for tree_id, weight in enumerate(weights)
    ]
    return {
        "data": create_parameter_table(
            spark, nodes, f"treeID int, nodeData struct<{NODE_SCHEMA}>"
        ),
        "treesMetadata": create_parameter_table(spark, tree_metadata, _TREE_SCHEMA),
    }


def create_parameter_table(
    spark: SparkSession, rows: list[tuple], schema: str | list[str]
) -> DataFrame:
    """Create a single-partition DataFrame of model parameters."""
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), schema)


def _metadata_json(
    spark: SparkSession, name: str, uid: str, params: dict, **extra_metadata
) -> str:
    header = {
        "class": f"org.apache.spark.ml.{name}",
        "sparkVersion": spark.version,
        "timestamp": 0,
    }
    return json.dumps(
        header
        | {"uid": uid, "paramMap": params, "defaultParamMap": {}}
        | extra_metadata
    )
