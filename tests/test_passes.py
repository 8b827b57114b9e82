"""Tests that training data preparation reads only the required rows and avoids redundant scans."""

import pytest
from pyspark.sql.functions import col, lit

from barcast.models.preprocessing import fit_preprocessing, fit_preprocessings
from barcast.operators import splits
from barcast.operators.selection import feature_statistics
from barcast.sources.scratch import materialize
from tests.fits import FEATURE_NAMES, make_training_set


def test_fits_per_fold_preprocessing_in_one_pass(spark):
    df = make_training_set(spark).rows
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    conditions = [col("id") < end for end in (0, 1, 900, 3000)]
    settings = ((-1, 1), FEATURE_NAMES, 3)
    fold_results = fit_preprocessings(
        df.mapInArrow(count_rows, df.schema), conditions, *settings
    )
    assert rows_read.value == 4000
    for (actual, counts), condition in zip(fold_results, conditions, strict=True):
        expected, expected_counts = fit_preprocessing(df.where(condition), *settings)
        assert (actual.features, counts) == (expected.features, expected_counts)
        assert actual.means + actual.scales == pytest.approx(
            expected.means + expected.scales, abs=1e-12
        )


def test_statistics_avoid_object_hash_aggregate_and_are_exact_for_constants(
    spark, capsys
):
    df = make_training_set(spark).rows.withColumn("flat", lit(0.1))
    statistics = feature_statistics(df, ["flat", "x0"])
    statistics.explain()
    assert "ObjectHashAggregate" not in capsys.readouterr().out
    (constant_stats, varying_stats), values = (
        statistics.orderBy("feature_no").collect(),
        df.toPandas().x0,
    )
    assert (constant_stats.mean, constant_stats.deviation, constant_stats.f_score) == (
        0.1,
        0,
        None,
    )
    assert [varying_stats.mean, varying_stats.deviation] == pytest.approx(
        [values.mean(), values.std(ddof=0)]
    )


def test_split_predicates_are_pushed_down_and_preserve_null_keys(
    spark, either_layout, capsys
):
    df = materialize(
        spark.range(100).selectExpr("nullif(id div 30, 0) AS series", "id")
    )
    first, second = splits.splits_by_position(df, ["series", "id"], lambda _: [20, 70])
    subsets = [
        df.where(condition)
        for condition in (first.train, first.test, second.train, second.test)
    ]
    actual_ids = [sorted(row.id for row in subset.collect()) for subset in subsets]
    assert actual_ids == [
        [*range(20)],
        [*range(20, 70)],
        [*range(70)],
        [*range(70, 100)],
    ]
    subsets[-1].explain("formatted")
    assert "GreaterThanOrEqual(series,2)" in capsys.readouterr().out
