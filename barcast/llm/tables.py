"""The standard corpus tables, and the quality ratings derived from their labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{folder}/{name}.parquet")


def quality_ratings(labels: DataFrame) -> DataFrame:
    """Map labels to grades: 0 for junk, 1 for well-formed but toxic, 2 for other well-formed text."""
    grade = col("quality") * (2 - coalesce("toxic", lit(0)))
    return labels.select("doc_id", grade.alias("grade"))
