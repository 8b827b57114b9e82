"""Streaming inference for scoring requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from barcast.models.base import Model
from barcast.plans.serving import respond
from barcast.streaming.runtime import start

_RESPONSE_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, status string, n_values int, prediction int, "
    "signal string, response string, outcome string"
)
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def serve_requests(
    requests: DataFrame, model: Model, output: str, every: str | None = None
) -> StreamingQuery:
    """Respond to each JSON scoring request exactly once, however late it or its duplicates arrive.

    Appends to ``responses``, partitioned by outcome (answered or rejected). There is no watermark,
    so request IDs stay in the deduplication state indefinitely. State is stored in RocksDB unless
    the session configures another state store provider.
    """
    outcome = when(col("status") == "ok", "answered").otherwise("rejected")
    responses = respond(requests, model).withColumn("outcome", outcome)
    writer = responses.writeStream.format("parquet").partitionBy("outcome")
    conf = requests.sparkSession.conf
    configured_provider = conf.get(_STATE_STORE_SETTING, None)
    conf.set(_STATE_STORE_SETTING, configured_provider or _ROCKSDB_PROVIDER)
    try:
        return start(writer.option("path", f"{output}/responses"), output, every)
    finally:
        if configured_provider is None:
            conf.unset(_STATE_STORE_SETTING)


def read_responses(spark: SparkSession, output: str) -> DataFrame:
    """Read all responses that ``serve_requests`` has committed so far."""
    return spark.read.schema(_RESPONSE_SCHEMA).parquet(f"{output}/responses")
