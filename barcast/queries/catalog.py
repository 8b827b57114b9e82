"""Registry of built-in queries, keyed by name."""

from pyspark.sql import DataFrame, SparkSession

from barcast.queries import (
    backtests,
    bars,
    dataset,
    files,
    indicators,
    preparation,
    scoring,
    training,
)
from barcast.sources.tables import write_table

QUERIES = {
    name: getattr(module, name)
    for module in (
        files,
        bars,
        indicators,
        dataset,
        preparation,
        training,
        scoring,
        backtests,
    )
    for name in module.__all__
}


def run_query(spark: SparkSession, query: str, tables: str, output: str) -> DataFrame:
    """Run a built-in query against a directory containing the standard tables.

    Writes the result as a table named after the query.
    """
    return write_table(QUERIES[query](spark, tables), f"{output}/{query}")
