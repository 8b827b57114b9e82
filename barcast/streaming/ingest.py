"""Streaming ingestion into the bar and feature tables."""

import math
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barcast.operators.features import labelled_dataset
from barcast.operators.merging import (
    ARRIVAL_ORDER,
    BAR_IDENTITY,
    BARS_BY_MONTH,
    latest_versions,
)
from barcast.schemas import FEATURES, FILE_SERIES, OHLCV_COLUMNS
from barcast.sources.folders import read_texts, walk_folder
from barcast.sources.price_files import (
    accepted_bars,
    check_pieces,
    file_statuses,
    parse_lines,
    price_files_only,
)
from barcast.sources.tables import Table
from barcast.streaming.runtime import (
    FILES_PER_BATCH,
    cached,
    for_each_batch,
    create_trigger_stream,
)


def upsert_bars(
    feed: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest bar per symbol and time, handling late bars and corrections in any order.

    Each batch writes only its own bars to ``bars``, and appends rows with a null ``bar_time`` to
    ``undated_feed``.
    """

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        spark = batch_df.sparkSession
        Table(spark, f"{output}/undated_feed").append(
            batch_df.filter("bar_time IS NULL"), batch
        )
        bars_table = Table(spark, f"{output}/bars")
        valid_df = batch_df.select(
            *BAR_IDENTITY, *ARRIVAL_ORDER, *OHLCV_COLUMNS
        ).dropna(subset="bar_time")
        versions = (
            valid_df.unionByName(bars_table.lookup(valid_df))
            if bars_table.exists()
            else valid_df
        )
        bars_table.upsert(latest_versions(versions, ARRIVAL_ORDER), BARS_BY_MONTH)

    return for_each_batch(feed, process_batch, output, every)


def grow_dataset(
    spark: SparkSession,
    folder: str,
    output: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Convert each new price file under ``folder`` into labelled feature rows, exactly once.

    Files are discovered and read as in ``ingest_files``, regardless of name, size or age, and must
    be written atomically. Each batch is first recorded in ``files``, then appended to
    ``rejected_files`` and ``dataset``. Each file is a complete series, so no other state is needed.
    """

    def ingest_new_files(trigger_df: DataFrame, _: str) -> None:
        session = trigger_df.sparkSession
        _process_pending_batch(session, folder, output)
        file_log = Table(session, f"{output}/files")
        new_files = price_files_only(walk_folder(session, folder))
        if file_log.exists():
            new_files = new_files.join(file_log.read(), "file_path", "anti")
        with cached(new_files):
            # The first trigger always writes a batch, even an empty one, to create the tables.
            n_batches = math.ceil(new_files.count() / files_per_batch) or int(
                not file_log.exists()
            )
            for batch_index in range(n_batches):
                batch_files = new_files.filter(
                    f"pmod(xxhash64(file_path), {n_batches}) = {batch_index}"
                )
                file_log.append(batch_files, uuid4().hex)
                _process_pending_batch(session, folder, output)

    return for_each_batch(create_trigger_stream(spark), ingest_new_files, output, every)


def _process_pending_batch(spark: SparkSession, folder: str, output: str) -> None:
    """Process the last recorded batch of files, unless it is already committed to the dataset."""
    file_log = Table(spark, f"{output}/files")
    dataset = Table(spark, f"{output}/dataset")
    batch = file_log.last_batch()
    if batch in (None, dataset.last_batch()):
        return
    files = read_texts(file_log.read([batch]), folder)
    with cached(parse_lines(files)) as lines, cached(
        check_pieces(lines)
    ) as validation_df:
        rejected_files = file_statuses(validation_df).filter("status != 'ok'")
        Table(spark, f"{output}/rejected_files").append(rejected_files, batch)
        features_df = labelled_dataset(accepted_bars(lines, validation_df), FILE_SERIES)
        features_df = features_df.select(
            "file_path", "line_no", "symbol", "bar_time", "label", *FEATURES
        )
        dataset.append(features_df, batch)
