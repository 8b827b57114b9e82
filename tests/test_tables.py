"""Tests for output tables: atomic overwrites, upserts, and the jobs that rely on them."""

import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from barcast.plans.upkeep import compact_table, export_table
from barcast.schemas import TABLE_SCHEMAS
from barcast.sources.tables import TableLayout, Table, read_table, write_table
from barcast.sources.versions import VersionLog
from tests.comparison import assert_same_rows
from tests.samples import make_dataframe, count_rows_on_disk, series

DAY = timedelta(days=1)
ID_RANGE_LAYOUT = TableLayout(["id"], "string(id div 10)")


def make_feed(spark, bars, first_id=1):
    received_at = datetime(2026, 1, 1)
    rows = [
        {"feed_id": n, "received_at": received_at, **bar}
        for n, bar in enumerate(bars, first_id)
    ]
    return make_dataframe(spark, rows, TABLE_SCHEMAS["bar_feed"])


def test_version_log_returns_latest_manifest(spark, output):
    version_log = VersionLog(spark, output)
    assert version_log.current() is None
    for version in range(19):
        version_log.publish({"number": version})
        assert version_log.current() == {"number": version}


def test_failed_write_leaves_table_unchanged(spark, output):
    df = write_table(spark.range(5), output)
    with pytest.raises(Exception, match="made-up crash"):
        write_table(
            df.selectExpr("IF(id = 4, raise_error('made-up crash'), id) AS id"), output
        )
    assert read_table(spark, output).count() == 5
    assert write_table(df.filter("id < 2"), output).count() == 2


def test_batch_append_is_idempotent(spark, output):
    table = Table(spark, output)
    for batch_id in ("first", "second", "second"):
        table.append(spark.range(3), batch_id)
    assert table.read().count() == 6


def test_compaction_rewrites_only_changed_partitions_and_drops_empty_ones(
    spark, output
):
    table = Table(spark, output)
    table.replace(spark.range(21), ID_RANGE_LAYOUT)
    partitions_before = table.parts()
    table.upsert(spark.range(0), ID_RANGE_LAYOUT, deleted=spark.range(19, 21))
    assert table.parts() == partitions_before
    assert_same_rows(table.read(), spark.range(19))

    assert compact_table(spark, output).collect() == []
    partitions_after = table.parts()
    assert (partitions_after["0"], "2" in partitions_after) == (
        partitions_before["0"],
        False,
    )
    assert_same_rows(table.read(), spark.range(19))
    assert (
        count_rows_on_disk(output),
        len(list(Path(output).glob("_versions/*.json"))),
    ) == (19, 1)
    table.upsert(spark.range(18, 25), ID_RANGE_LAYOUT)
    assert_same_rows(export_table(spark, output, f"{output}-plain"), spark.range(25))


def test_compaction_reports_but_keeps_stale_files_from_other_runs(
    spark, tmp_path, output
):
    Table(spark, output).replace(spark.range(20), ID_RANGE_LAYOUT)
    copied_path = str(shutil.copytree(output, tmp_path / "inherited"))
    table = Table(spark, copied_path)
    old_partition_dir = table.parts()["1"]
    table.upsert(spark.range(15, 16), ID_RANGE_LAYOUT)
    assert compact_table(spark, copied_path).collect() == [
        (f"{copied_path}/{old_partition_dir}",)
    ]
    assert (table.read().count(), count_rows_on_disk(copied_path)) == (20, 30)


def test_auto_compaction_limits_data_directory_count(spark, output, monkeypatch):
    monkeypatch.setattr("barcast.sources.tables.MERGE_AT", 3)
    append_table = Table(spark, f"{output}/appended")
    upsert_table = Table(spark, f"{output}/upserted")
    upsert_table.replace(
        spark.range(10).selectExpr("id", "-1 AS batch"), ID_RANGE_LAYOUT
    )
    for batch_id in range(14):
        append_table.append(spark.range(batch_id, batch_id + 1), str(batch_id))
        updates_df = spark.range(1 if batch_id < 8 else 2).selectExpr(
            "id", f"{batch_id} AS batch"
        )
        upsert_table.upsert(updates_df, ID_RANGE_LAYOUT)
        assert sorted(upsert_table.read().collect())[:3:2] == [(0, batch_id), (2, -1)]
    assert list(append_table.parts()) == ["8++", "11+", "12", "13"]
    assert all(
        len(list(table_dir.glob("data-*"))) <= 10
        for table_dir in Path(output).iterdir()
    )
    append_table.compact()
    assert list(append_table.parts()) == ["all", "13"]
    assert_same_rows(append_table.read(), spark.range(14))
