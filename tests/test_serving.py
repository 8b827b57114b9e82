"""Tests for request scoring, lookups and model reports. Malformed payloads are synthetic."""

import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from barcast.models.saved import gain_importances, load_model
from barcast.operators.requests import parse_payloads
from barcast.queries import scoring
from barcast.schemas import TABLE_SCHEMAS
from barcast.sources.tables import read_table
from tests import brute_force
from tests.samples import make_dataframe, collect_records

WELL_FORMED = {
    '{"features": [1, -2.5e1]}': [1, -25],
    ' {\n\t"features" : [ 0 , 1E-400 ]\r\n} ': [0, 0],
    '{"features": "x", "a": {"features": [9]}, "f\\u0065atures": [3, 4]}': [3, 4],
    '{"size": 1e999, "features": [123456789012345678901234567890, 1]}': [
        1.2345678901234568e29,
        1,
    ],
    '{"features": []}': [],
    '{"features": [1, 2, 3]}': [1, 2, 3],
}
MALFORMED = [
    *(
        None,
        "",
        "null",
        "7",
        '"features"',
        "[1, 2]",
        '[{"features": [1, 2]}]',
        "[" * 100_000,
    ),
    *(
        "{'features': [1, 2]}",
        '{"Features": [1, 2]}',
        '{"features": [1, 2]',
        '{"features": 1}',
    ),
    *(
        '{"features": [1, 2]} x',
        '{"features": [1, 2]}{}',
        '{"features": [1, 2], "a": NaN}',
    ),
    *(
        '{"features": "[1, 2]"}',
        '{"features": [1, 2], "features": null}',
        '{"features": {}}',
    ),
    *(
        f'{{"features": [1, {element}]}}'
        for element in (
            "null",
            '"2"',
            "true",
            "[2]",
            "NaN",
            "-Infinity",
            "1e999",
            "9" * 400,
        )
    ),
    *(
        f'{{"features": [1, {number}]}}'
        for number in ("02", "+2", "2.", ".5", "2,", "0x2")
    ),
]


@pytest.fixture(scope="module")
def live(spark, tables):
    return scoring.load_saved_model(spark, tables)


def test_accepts_only_strict_json_with_finite_features(spark):
    payloads_df = make_dataframe(
        spark, enumerate([*WELL_FORMED, *MALFORMED]), "id int, payload string"
    )
    parsed = [
        tuple(row.values())[1:]
        for row in collect_records(parse_payloads(payloads_df, width=2), "id")
    ]
    expected = [
        ("ok", 2, values) if len(values) == 2 else ("wrong_length", len(values), None)
        for values in WELL_FORMED.values()
    ]
    assert parsed == expected + [("malformed", None, None)] * len(MALFORMED)


def test_extra_fields_allow_deep_nesting_but_require_valid_json(spark):
    def make_payload(inner_value, features="[1, 2]"):
        nested_json = '[{"a": ' * 30_000 + inner_value + "}]" * 30_000
        return f'{{"deep": {nested_json}, "features": {features}}}'

    valid = [
        make_payload("1"),
        make_payload(r'"]}\"[\\"'),
        make_payload('{"features": [3, 4]}'),
    ]
    invalid = [
        make_payload(inner_value)
        for inner_value in ("NaN", "[1,]", "[}", "1[]", "{[]: 1}", '"open', "[", "1]")
    ]
    invalid += [
        make_payload("1", "[1, [2]]"),
        make_payload("1") + "]",
        make_payload("1") + "[",
        make_payload("1")[:-1],
    ]
    payloads_df = make_dataframe(
        spark, enumerate([*valid, *invalid]), "id int, payload string"
    )
    parsed = [
        (row["status"], row["features"])
        for row in collect_records(parse_payloads(payloads_df, 2), "id")
    ]
    assert parsed == [("ok", [1, 2])] * len(valid) + [("malformed", None)] * len(
        invalid
    )


def test_simple_payloads_bypass_python_parser(spark, monkeypatch):
    def fail_on_non_null(payloads: pa.Array) -> pa.Array:
        if payloads.null_count < len(payloads):
            raise ValueError("a body reached the parser")
        return pa.nulls(len(payloads), pa.list_(pa.float64()))

    monkeypatch.setattr("barcast.operators.requests._feature_lists", fail_on_non_null)
    feature_lists = [[0.1, -1e-300], [], list(range(50_000)), [1, 10**400]]
    payload_rows = enumerate(
        json.dumps({"features": values}, indent=1) for values in feature_lists
    )
    parsed_df = parse_payloads(
        make_dataframe(spark, payload_rows, "id int, payload string"), width=2
    )
    actual = [
        (row["n_values"], row["features"]) for row in collect_records(parsed_df, "id")
    ]
    assert actual == [(2, feature_lists[0]), (0, None), (50_000, None), (None, None)]


def test_batch_scoring_matches_per_request_reference(spark, data_dir, live):
    tables = f"{data_dir}/sf0.01"
    requests = pq.read_table(f"{tables}/api_requests.parquet").to_pydict()
    payloads = dict(zip(requests["request_id"], requests["payload"]))
    parsed = scoring.parse_requests(spark, tables).collect()
    responses = {
        row.request_id: row for row in scoring.score_requests(spark, tables).collect()
    }
    assert len(parsed) == len(responses) == len(payloads)
    for request_id, status, n_values, *values in parsed:
        try:
            features = np.array(
                json.loads(payloads[request_id])["features"], dtype=float
            )
            length = len(features) if np.isfinite(features).all() else None
        except (KeyError, TypeError, ValueError):
            length = None
        assert status == {15: "ok", None: "malformed"}.get(length, "wrong_length")
        assert n_values == length
        assert values == (list(features) if length == 15 else [None] * 15)
        prediction = (
            int(brute_force.linear_margin(live, features) > 0) if length == 15 else None
        )
        assert responses[request_id][1:] == (
            status,
            prediction,
            {1: "UP", 0: "DOWN"}.get(prediction),
        )


def test_trees_branch_left_at_threshold_regardless_of_node_order(spark):
    nodes = [
        {"tree_no": 0, "node_no": 7, "leaf_value": -1.0},
        {"tree_no": 1, "node_no": 0, "leaf_value": 0.25},
        {"tree_no": 0, "node_no": 3, "leaf_value": 1.0},
        dict(
            tree_no=0, node_no=0, slot=2, threshold=0.5, left_no=7, right_no=3, gain=2.0
        ),
    ]
    model_row = ("tiny", "trees", 0.75, ["a", "b"], [0.0, 1.0], [1.0, 2.0], [], nodes)
    models_df = make_dataframe(spark, [model_row], TABLE_SCHEMAS["saved_models"])
    features_df = make_dataframe(
        spark, [(0.0, 2.0), (0.0, 2.1), (None, 2.1)], "a double, b double"
    )
    scores = (
        load_model(models_df, "tiny")
        .score(features_df)
        .select("margin", "prediction", "signal")
    )
    assert scores.collect() == [(0, 0, "DOWN"), (2, 1, "UP"), (None, None, None)]
    importances = sorted(gain_importances(models_df).collect())
    assert importances == [("tiny", "a", 1, 0, 2), ("tiny", "b", 2, 1, 1)]
    with pytest.raises(LookupError):
        load_model(models_df, "absent")
