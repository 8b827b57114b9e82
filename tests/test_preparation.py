"""Tests for train/test splits, folds, sampling, feature selection and scaling."""

import numpy as np
import pytest
from pyspark.sql.functions import desc

from barcast.models.preprocessing import fit_preprocessing
from barcast.operators import splits
from barcast.operators.selection import (
    select_best_features,
    class_balance,
    feature_statistics,
)
from barcast.queries.preparation import sample_training_rows, split_by_position
from tests.samples import make_dataframe, collect_records


def sizes(df, folds):
    return [
        (df.filter(fold.train).count(), df.filter(fold.test).count()) for fold in folds
    ]


@pytest.mark.parametrize(
    ("n_rows", "expected"), [(0, (0, 0)), (1, (0, 1)), (7, (5, 2))]
)
def test_holdout_uses_80_percent_for_training(spark, n_rows, expected):
    df = spark.range(n_rows)
    assert sizes(df, splits.splits_by_position(df, ["id"], splits.holdout_start)) == [
        expected
    ]


def test_folds_use_expanding_window_and_require_six_rows(spark, either_layout):
    df = spark.range(20)
    folds = splits.splits_by_position(df, ["id"], splits.fold_starts)
    assert sizes(df, folds) == [(5, 3), (8, 3), (11, 3), (14, 3), (17, 3)]
    small_input_folds = splits.splits_by_position(
        spark.range(5), ["id"], splits.fold_starts
    )
    assert splits.assign_folds(spark.range(5), small_input_folds).count() == 0


def test_time_split_keeps_equal_timestamps_together_and_purges_look_ahead(spark):
    times = [(1, 2), (2, 3), (2, 9), (3, 4), (3, 4)]
    rows = [(bar_id, *pair) for bar_id, pair in enumerate(times)]
    rows = make_dataframe(spark, rows, "bar_id int, bar_time int, next_time int")
    (split,) = splits.splits_by_time(splits.start_times(rows, splits.holdout_start))
    roles = [role for (role,) in rows.select(split.role("purged")).collect()]
    assert roles == ["train", "purged", "purged", "test", "test"]


@pytest.mark.parametrize("size", [0, 1, 3000, 50_000])
def test_samples_are_exact_size_uniform_and_independent_of_partitioning(spark, size):
    df = spark.range(40_000)
    sample = collect_records(splits.sample_rows(df, ["id"], size), "draw_no")
    expected_size = min(size, 40_000)
    assert [row["draw_no"] for row in sample] == list(range(1, expected_size + 1))
    assert len({row["id"] for row in sample}) == expected_size
    decile_counts = np.bincount([row["id"] // 4000 for row in sample], minlength=10)
    assert (
        np.abs(decile_counts - expected_size / 10).max()
        <= 4 * np.sqrt(expected_size / 10) + 1
    )
    reordered_df = df.orderBy(desc("id")).repartition(3)
    assert (
        collect_records(splits.sample_rows(reordered_df, ["id"], size), "draw_no")
        == sample
    )


def test_sampling_uses_only_training_rows_and_preserves_labels(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    train = (
        split_by_position(spark, tables)
        .filter("split = 'train'")
        .drop("row_no", "split")
    )
    train = set(train.collect())
    samples = sample_training_rows(spark, tables).collect()
    assert {row[2:] for row in samples if row.cap == 500_000} == train
    assert len({row[2:] for row in samples if row.cap == 5000} & train) == 5000
    assert len(samples) == len(train) + 5000


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(0, 1.0, 5.0), (0, 3.0, 6.0), (0, 2.0, 4.0), (1, 6.0, 5.5)]
    rows = make_dataframe(spark, rows, "label int, strong double, weak double")
    return rows.selectExpr(
        "*", "0.1D AS flat", "strong AS twin", "double(label) AS leak"
    )


def test_class_weights_balance_labels(labelled):
    assert sorted(class_balance(labelled).collect()) == [
        (0, 3, 0.75, 2 / 3),
        (1, 1, 0.25, 2),
    ]


def test_feature_ranking_prefers_later_feature_on_ties_and_sorts_null_scores_last(
    labelled,
):
    selected_df = select_best_features(
        feature_statistics(labelled, labelled.columns[1:]), keep=4
    )
    ranked = [
        (row["feature"], row["slot"], row["f_score"])
        for row in collect_records(selected_df, "rank")
    ]
    assert ranked == [
        ("twin", 3, pytest.approx(12)),
        ("strong", 1, pytest.approx(12)),
        ("weak", 2, pytest.approx(0.1875)),
        ("leak", 4, None),
    ]


@pytest.mark.parametrize("condition", ["label = 0", "label = 2"])
def test_f_scores_require_both_classes(labelled, condition):
    statistics = feature_statistics(labelled.filter(condition), ["strong", "weak"])
    assert statistics.select("mean_up", "f_score").collect() == [(None, None)] * 2


def test_scaling_uses_clipped_values_and_population_stddev(labelled):
    preprocessing, counts = fit_preprocessing(
        labelled, (0.0, 4.0), ["strong", "flat"], keep=2
    )
    assert counts == dict(labelled.groupBy("label").count().collect())
    assert preprocessing.means == pytest.approx([2.5, 0.1])
    assert preprocessing.scales == pytest.approx([np.std([1, 3, 2, 4]), 1])
