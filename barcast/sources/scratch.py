"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from barcast.schemas import COMPRESSION
from barcast.sources.locations import Location


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, which MLlib is given as well.

    Only a local session may leave the setting out; it gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="barcast-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = f"{get_checkpoint_folder(spark).rstrip('/')}/barcast-{uuid4().hex}"
    Location(spark, folder).create_temporary_folder()
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, computing it once and truncating its lineage.

    Unlike ``checkpoint()``, the Parquet copy allows column pruning in downstream reads.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.option("parquet.enable.dictionary", "false").parquet(
        path, compression=COMPRESSION
    )
    return spark.read.schema(df.schema).parquet(path)
