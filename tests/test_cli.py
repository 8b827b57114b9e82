"""End-to-end CLI tests, from raw file ingestion to request serving."""

import json

import pyarrow.parquet as pq
import pytest

from barcast import cli
from barcast.schemas import TABLE_SCHEMAS
from barcast.sources.tables import read_table
from barcast.streaming.requests import read_responses
from tests.samples import START, make_arrow_table, csv_text, random_walk, write_tree


@pytest.fixture
def run(spark, output, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    return lambda *args: cli.main([*args, "--output", output])


def test_trained_model_is_usable_by_downstream_jobs(spark, run, tmp_path, output):
    files = {
        f"s{n}.us.txt": csv_text(random_walk(f"s{n}", 119, seed=n)) for n in range(3)
    }
    bars_path = f"{output}/stored_bars"
    bundle_path = f"{output}/bundle"
    run(
        "ingest-files",
        "--folder",
        write_tree(tmp_path / "raw", files),
        "--max-files",
        "2",
    )
    run("assign-bar-ids", "--bars", f"{output}/bars")
    run("benchmark-classifiers", "--bars", bars_path, "--classifiers", "decision_tree")
    run("score-bars", "--bars", bars_path, "--model", bundle_path)
    run("explain-model", "--bars", bars_path, "--model", bundle_path)
    predictions = read_table(spark, f"{output}/predictions")
    assert predictions.filter("signal IN ('UP', 'DOWN')").count() == 200
    assert read_table(spark, f"{output}/importances").count() == 15

    requests_path = write_tree(tmp_path / "inbox", {})
    requests = [(1, START, json.dumps({"features": [0.5] * 15})), (2, START, None)]
    pq.write_table(
        make_arrow_table(requests, TABLE_SCHEMAS["api_requests"]),
        f"{requests_path}/0.parquet",
    )
    run("serve-requests", "--requests", requests_path, "--model", bundle_path)
    responses = read_responses(spark, output).selectExpr(
        "request_id", "signal IS NOT NULL"
    )
    assert sorted(responses.collect()) == [(1, True), (2, False)]


def test_selects_saved_model_by_name(run, tables, capsys):
    run(
        *("answer-lookups", "--lookups", f"{tables}/ticker_lookups.parquet"),
        *("--bars", f"{tables}/price_bars.parquet"),
        *("--model", f"{tables}/saved_models.parquet", "--model-name", "boosted"),
    )
    assert "|ready" in capsys.readouterr().out


def test_builtin_query_writes_table_named_after_query(spark, run, tables, output):
    run("run-query", "--query", "saved_model_importance", "--tables", tables)
    assert read_table(spark, f"{output}/saved_model_importance").count() == 15


def test_missing_output_argument_is_reported_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        cli.main(["write-dataset", "--bars", "somewhere"])
    assert "--output" in capsys.readouterr().err
