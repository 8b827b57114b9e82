"""Tests that streaming results match batch results regardless of batching, restarts and crashes."""

import json
import os
import time
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from barcast.queries.scoring import load_saved_model
from barcast.schemas import TABLE_SCHEMAS
from barcast.sources.tables import read_table
from barcast.sources.versions import VersionLog
from barcast.streaming import signals as live_signals
from barcast.streaming.runtime import read_table_stream
from barcast.streaming.signals import emit_signals, settle_signals
from tests.samples import make_arrow_table, random_walk, count_rows_on_disk, write_tree

ARRIVAL_TIME = datetime(2026, 1, 1)


def backdate(path, days):
    os.utime(path, (time.time() - days * 86_400,) * 2)


@pytest.fixture(scope="module")
def live(spark, tables):
    return load_saved_model(spark, tables)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a runner that restarts a job after writing each input batch. During the second batch,
    it injects crashes, each right after the job's first commit to a different table. Each file is
    backdated a month further than the previous one to simulate moved or backfilled files.
    """
    original_publish = VersionLog.publish
    crashed_schemas = set()

    def publish_and_crash(version_log, manifest):
        original_publish(version_log, manifest)
        if (schema_json := json.dumps(manifest["schema"])) not in crashed_schemas:
            crashed_schemas.add(schema_json)
            raise RuntimeError("made-up crash")

    def run_batches(job, table, batches, crashes=2):
        input_dir = write_tree(tmp_path / "in", {})
        for batch_id, rows in enumerate(batches):
            pq.write_table(
                make_arrow_table(rows, TABLE_SCHEMAS[table]),
                f"{input_dir}/{batch_id}.parquet",
            )
            backdate(f"{input_dir}/{batch_id}.parquet", days=30 * batch_id)
            for _ in range(crashes if batch_id == 1 else 0):
                with monkeypatch.context() as patch:
                    patch.setattr(VersionLog, "publish", publish_and_crash)
                    with pytest.raises(StreamingQueryException, match="made-up crash"):
                        job(
                            read_table_stream(spark, input_dir, table)
                        ).awaitTermination()
            job(read_table_stream(spark, input_dir, table)).awaitTermination()

    return run_batches


@pytest.mark.parametrize("job", [emit_signals, settle_signals])
def test_micro_batch_skips_symbols_without_new_bars(
    spark, deliver, live, output, monkeypatch, job
):
    walk = random_walk("", 22, 1)
    batch_counts = []
    original_score = live_signals._score
    feed = [
        bar
        | {
            "symbol": f"s{n}",
            "feed_id": 100 * n + bar_index,
            "received_at": bar["bar_time"],
        }
        for bar_index, bar in enumerate(walk)
        for n in range(2000 if bar_index < 21 else 1)
    ]

    def score_spy(bars, model):
        batch_counts.append((bars.count(), count_rows_on_disk(output)))
        return original_score(bars, model)

    monkeypatch.setattr(live_signals, "_score", score_spy)
    deliver(
        lambda stream: job(stream, live, output), "bar_feed", [feed[:-1], feed[-1:]], 0
    )
    n_scored, n_written_before = batch_counts[-1]
    assert (n_scored, count_rows_on_disk(output) - n_written_before) == (19 + 1, 19 + 1)
