"""Sources and query startup helpers shared by the streaming jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barcast.schemas import TABLE_SCHEMAS

FILES_PER_BATCH = 1000
_COALESCE_CACHED_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
# By default Spark ignores a file that is a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = f"{2**62}ms"


def read_table_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files landing in ``folder``, oldest first, using a standard table schema.

    Files are read regardless of modification time, so the stream tracks every file it has read.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    reader = reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return reader.parquet(folder)


def create_trigger_stream(spark: SparkSession) -> DataFrame:
    """Create a stream with one batch per trigger, for jobs that poll for their own input."""
    return spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )


def start(
    writer: DataStreamWriter, output: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start or resume a streaming query with the given ``trigger_interval``, such as '1 minute'.

    Without an interval, the query processes all available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.trigger(**trigger).start(checkpointLocation=f"{output}/checkpoint")


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], None],
    output: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and a batch name that is stable across replays."""

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        # The stream has its own session. Without this setting, a small cached batch would
        # still run a task, and write a file, for every shuffle partition.
        rows.sparkSession.conf.set(_COALESCE_CACHED_SETTING, "true")
        with cached(rows):
            handler(rows, f"batch-{batch_id}")

    return start(
        stream.writeStream.foreachBatch(process_batch), output, trigger_interval
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
