"""Table maintenance jobs: compaction and export."""

from pyspark.sql import DataFrame, SparkSession

from barcast.sources.locations import Location
from barcast.sources.tables import Table, read_table


def compact_table(spark: SparkSession, table: str) -> DataFrame:
    """Compact a table fragmented by many batch writes and return its superseded folders.

    Rows are unchanged, an interrupted run is safe to retry, and the table still accepts new
    batches. Superseded data written by this process is deleted. The returned folders come from
    earlier runs: they are no longer read, and the storage owner can safely delete them.
    """
    target_table = Table(spark, table)
    target_table.compact()
    target_table.remove_superseded()
    active_folders, superseded = set(target_table.folders()), []
    for folder in Location(spark, table).names():
        if any(path.startswith(f"{folder}/") for path in active_folders):
            children = Location(spark, f"{table}/{folder}").names()
            superseded += [f"{folder}/{name}" for name in children if "=" in name]
        elif folder.startswith("data-"):
            superseded.append(folder)
    rows = [
        (f"{table}/{folder}",) for folder in sorted(set(superseded) - active_folders)
    ]
    return spark.createDataFrame(rows, "superseded_folder string")


def export_table(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Export a table's current snapshot to a new, plain Parquet folder for external tools."""
    read_table(spark, table).write.parquet(output)
    return spark.read.parquet(output)
