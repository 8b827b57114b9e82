"""Tests for classifier fitting, saving, comparison and validation on series with a synthetic signal."""

from dataclasses import replace

import numpy as np
import pytest

from barcast.models.bundle import load_bundle
from barcast.models.classifiers import CLASSIFIERS
from barcast.models.experiment import holdout_by_position, holdout_by_time
from barcast.models.fitting import training_set
from barcast.operators.cleaning import clip
from barcast.operators.selection import select_best_features, feature_statistics
from barcast.plans import training as jobs
from barcast.queries.training import model_bundle_round_trip
from barcast.schemas import MEMBER_SERIES
from barcast.sources.tables import read_table
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.samples import (
    csv_text,
    random_walk,
    collect_records,
    series,
    make_stored_bars,
    with_ids,
    write_tree,
    make_zip,
)

LOGISTIC = CLASSIFIERS["logistic"]
CANDIDATE_CLASSIFIERS = {
    "tree": CLASSIFIERS["decision_tree"],
    "logistic": LOGISTIC,
    "twin": LOGISTIC,
}
BARS = [bar for n in range(20) for bar in random_walk(f"s{n}", 400, seed=n, dirt=0.002)]


def scaled(rows, preprocessing):
    values = brute_force.to_matrix(rows, preprocessing.features)
    values = values.clip(*preprocessing.bounds) if preprocessing.bounds else values
    return (values - preprocessing.means) / preprocessing.scales


def column(rows, name):
    return np.array([row[name] for row in rows])


def optimal_margins(train_rows, test_rows, preprocessing):
    coefficients = brute_force.logistic_optimum(
        scaled(train_rows, preprocessing), column(train_rows, "label")
    )
    return coefficients[0] + scaled(test_rows, preprocessing) @ coefficients[1:]


def compute_accuracy(rows):
    return np.mean(column(rows, "prediction") == column(rows, "label"))


@pytest.fixture(scope="module")
def bars(spark):
    return make_stored_bars(spark, BARS)


@pytest.fixture(scope="module")
def experiment(bars):
    return holdout_by_position(bars)


@pytest.fixture(scope="module")
def training(experiment):
    return experiment.training_set()


@pytest.fixture(scope="module")
def large_holdout(spark):
    """Return a holdout split large enough to compare accuracies within two percentage points."""
    bars = [
        bar for n in range(100) for bar in random_walk(f"s{n}", 400, seed=n, dirt=0.002)
    ]
    return holdout_by_position(make_stored_bars(spark, bars))


@pytest.mark.parametrize(
    ("name", "shape"),
    {
        "logistic": {"maxIter": 400, "regParam": 0.001, "standardization": False},
        "decision_tree": {"maxDepth": 8, "impurity": "gini"},
        "random_forest": {
            "numTrees": 120,
            "maxDepth": 10,
            "featureSubsetStrategy": "sqrt",
        },
        "gradient_boosting": {"maxIter": 100, "maxDepth": 3, "stepSize": 0.1},
        "linear_svm": {"regParam": 0.001, "fitIntercept": True},
        "mlp": {"layers": [15, 64, 32, 2], "maxIter": 200, "tol": 1e-4},
        "boosted_deep": {
            "maxIter": 200,
            "maxDepth": 6,
            "stepSize": 0.05,
            "maxBins": 256,
        },
        "boosted_light": {
            "maxIter": 200,
            "maxDepth": 5,
            "minInstancesPerNode": 20,
            "maxBins": 255,
        },
    }.items(),
)
def test_classifiers_use_documented_hyperparameters(spark, name, shape):
    estimator = CLASSIFIERS[name].build(1000, 15)
    assert {param: estimator.getOrDefault(param) for param in shape} == shape


def test_seeded_fit_is_independent_of_input_partitioning(spark, experiment, training):
    base = CLASSIFIERS["random_forest"]
    forest = replace(base, build=lambda *args: base.build(*args).setNumTrees(4))
    repartitioned = training_set(
        experiment.train.repartition(5), experiment.key, experiment.preprocessing
    )
    assert repartitioned.label_counts == experiment.label_counts
    original_model = training.fit(forest)
    repartitioned_model = repartitioned.fit(forest)
    assert_same_rows(
        original_model.score(experiment.test),
        repartitioned_model.score(experiment.test),
    )


@pytest.mark.parametrize("name", ["decision_tree", "random_forest"])
def test_seeded_fit_is_independent_of_core_count(
    spark, large_holdout, monkeypatch, name
):
    base, scored_dfs = CLASSIFIERS[name], []
    shallow = replace(base, build=lambda *args: base.build(*args).setMaxDepth(4))
    for n_cores in (1, 64):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        scored_dfs.append(
            large_holdout.training_set().fit(shallow).score(large_holdout.test)
        )
    assert_same_rows(*scored_dfs)


def test_tables_prepared_from_files_and_stored_bars_match(spark, tmp_path, output):
    walks = [random_walk(f"s{n}", 70, seed=n, dirt=0.01) for n in range(3)]
    files = {f"s{n}.us.txt": csv_text(walk) for n, walk in enumerate(walks)} | {
        "bad.txt": "Date"
    }
    from_files_df = jobs.prepare_folder_tables(
        spark, write_tree(tmp_path / "in", files), output
    )
    from_bars_df = jobs.prepare_tables(
        make_stored_bars(spark, sum(walks, [])), f"{output}/stored"
    )
    bar_id_expr = "70 * int(substr(symbol, 2)) + line_no AS bar_id"
    assert_same_rows(
        from_files_df.selectExpr(bar_id_expr, *from_bars_df.columns[1:]), from_bars_df
    )

    single_row_dir = write_tree(
        tmp_path / "one", {"a.us.txt": csv_text(random_walk("a", 20, seed=1))}
    )
    assert jobs.prepare_folder_tables(spark, single_row_dir, output).count() == 0


def test_loaded_bundle_batch_and_request_predictions_match(spark, tables):
    rows = model_bundle_round_trip(spark, tables).collect()
    assert {row[2:] for row in rows} == {(0, 0, 0), (1, 1, 1)}


def test_holdout_applies_row_limits(bars):
    limited_holdout = holdout_by_position(bars, rows_per_series=50, train_sample=300)
    assert (limited_holdout.train.count(), limited_holdout.test.count()) == (300, 200)


def test_cross_validation_matches_exact_fit_on_each_fold(bars, experiment, output):
    scores = collect_records(jobs.validate_classifier(bars, output, LOGISTIC), "fold")
    rows = collect_records(experiment.train, *experiment.key)
    fold_size = len(rows) // 6
    assert len(scores) == 5
    for fold, score in enumerate(scores):
        test_start = len(rows) - (5 - fold) * fold_size
        train_rows = rows[:test_start]
        test_rows = rows[test_start : test_start + fold_size]
        predictions = (
            optimal_margins(train_rows, test_rows, experiment.preprocessing) > 0
        )
        assert (score["train_rows"], score["test_rows"]) == (test_start, fold_size)
        expected_accuracy = np.mean(predictions == column(test_rows, "label"))
        assert score["accuracy"] == pytest.approx(expected_accuracy, abs=0.003)
        assert score["mean_accuracy"] == pytest.approx(
            column(scores, "accuracy").mean()
        )


def test_screen_scores_latest_complete_bar_per_symbol(bars, experiment, output):
    signals = collect_records(jobs.screen_next_bar(bars, output, LOGISTIC), "symbol")
    latest_rows = list(
        {
            row["symbol"]: row for row in brute_force.build_dataset(with_ids(BARS))
        }.values()
    )
    margins = optimal_margins(
        collect_records(experiment.train), latest_rows, experiment.preprocessing
    )
    assert list(column(signals, "bar_time")) == list(column(latest_rows, "bar_time"))
    assert list(column(signals, "signal")) == list(np.where(margins > 0, "UP", "DOWN"))


def test_walk_forward_backtest_has_no_lookahead_bias(spark, bars, output):
    backtest_rows = collect_records(
        jobs.backtest_walk_forward(bars, output, LOGISTIC), "bar_id"
    )
    labeled_rows = collect_records(holdout_by_time(bars).train, "bar_id")
    assert len(set(column(backtest_rows, "bar_id"))) == len(backtest_rows)
    for score in read_table(spark, f"{output}/fold_scores").collect():
        fold_rows = [row for row in backtest_rows if row["fold"] == score.fold]
        test_start, test_ids = min(column(fold_rows, "bar_time")), set(
            column(fold_rows, "bar_id")
        )
        train_rows = [row for row in labeled_rows if row["next_time"] < test_start]
        preprocessing = load_bundle(
            spark, f"{output}/folds/{score.fold}/bundle"
        ).preprocessing
        assert preprocessing.means == pytest.approx(
            brute_force.to_matrix(train_rows, preprocessing.features).mean(0)
        )

        margins = optimal_margins(
            train_rows,
            [row for row in labeled_rows if row["bar_id"] in test_ids],
            preprocessing,
        )
        assert np.mean((margins > 0) == column(fold_rows, "prediction")) > 0.995
        assert score.train_rows == len(train_rows)
        expected_return = column(fold_rows, "prediction") @ column(
            fold_rows, "next_ret"
        )
        assert score.total_return == pytest.approx(expected_return)


def check_report(spark, report_df, experiment, output):
    """Assert that the report is consistent with all outputs written by the training run."""
    best, *others = collect_records(report_df, "rank")
    assert (best["model"], others[0]["model"], best["is_best"]) == (
        "logistic",
        "twin",
        True,
    )
    for row in (*others, best):
        predictions_df = read_table(spark, f"{output}/predictions/{row['model']}")
        rows = collect_records(predictions_df, *experiment.key)
        predictions = column(rows, "prediction")
        labels = column(rows, "label")
        assert (row["train_rows"], row["test_rows"]) == (
            experiment.train.count(),
            len(rows),
        )
        assert row["accuracy"] == pytest.approx(compute_accuracy(rows))
        assert row["f1"] == pytest.approx(
            2 * (predictions @ labels) / (predictions.sum() + labels.sum())
        )

    metrics = brute_force.backtest(predictions * column(rows, experiment.earned_return))
    folds = [
        collect_records(read_table(spark, f"{output}/folds/{n}/predictions"))
        for n in range(5)
    ]
    metrics["cv_accuracy"] = np.mean([compute_accuracy(fold) for fold in folds])
    assert {name: best[name] for name in metrics} == pytest.approx(metrics)
    assert {row[name] for row in others for name in metrics} == {None}
    rescored_df = load_bundle(spark, f"{output}/bundle").score(experiment.test)
    assert_same_rows(
        *(
            df.select(*experiment.key, "prediction")
            for df in (rescored_df, predictions_df)
        )
    )


def test_train_from_archives_end_to_end(spark, tmp_path, output):
    members = {
        f"s{n}.us.txt": csv_text(BARS[400 * n : 400 * (n + 1)]) for n in range(6)
    }
    redelivered_zip = make_zip({"s0.us.txt": csv_text(BARS[-400:])})
    input_dir = write_tree(
        tmp_path / "in",
        {"a.zip": make_zip(members), "b.zip": redelivered_zip, "c.zip": b""},
    )
    report_df = jobs.train_from_archives(
        spark, input_dir, output, CANDIDATE_CLASSIFIERS
    )
    experiment = holdout_by_position(read_table(spark, f"{output}/bars"), MEMBER_SERIES)
    check_report(spark, report_df, experiment, output)


def test_train_by_time_end_to_end(spark, bars, output):
    check_report(
        spark,
        jobs.train_by_time(bars, output, CANDIDATE_CLASSIFIERS),
        holdout_by_time(bars),
        output,
    )


@pytest.mark.parametrize("length", [0, 24])
def test_jobs_skip_folds_when_data_is_insufficient(spark, output, length):
    bars_df = make_stored_bars(spark, series("a", range(1, length + 1)))
    report_df = jobs.train_by_time(bars_df, output, CANDIDATE_CLASSIFIERS)
    assert report_df.filter("is_best").select("model", "cv_accuracy").collect() == [
        ("tree", None)
    ]
    assert jobs.backtest_walk_forward(bars_df, output, LOGISTIC).count() == 0


def test_fold_with_only_positive_labels_takes_no_position(spark, output):
    backtest_df = jobs.backtest_walk_forward(
        make_stored_bars(spark, series("a", range(1, 61))), output, LOGISTIC
    )
    assert backtest_df.select("label", "prediction").distinct().collect() == [(1, 0)]
