"""Class balance, ANOVA F-scores and feature selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    nanvl,
    posexplode,
    row_number,
)

from barcast.schemas import FEATURES, N_SELECTED_FEATURES
from barcast.session import limit_codegen_method_size


def class_balance(df: DataFrame) -> DataFrame:
    """Return the row count, share of rows and balanced class weight for each label."""
    global_window = Window.partitionBy()
    n_rows = col("n_rows")
    n_total = F.sum("n_rows").over(global_window)
    counts_df = df.groupBy("label").agg(count("*").alias("n_rows"))
    weight = n_total / (count("*").over(global_window) * n_rows)
    return counts_df.withColumns({"share": n_rows / n_total, "weight": weight})


def feature_statistics(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute one row of statistics per feature in a single pass over rows labelled 0 or 1.

    Returns the count and mean by label, the one-way ANOVA ``f_score`` (null where undefined), and
    the overall ``mean`` and population standard ``deviation``. All features share one aggregation,
    so identical columns get exactly the same score.
    """
    return statistics_from_moments(label_moments(df, features), features)


def label_moments(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute count ``n``, ``mean`` and sample ``variance`` by ``keys``, label and feature."""
    limit_codegen_method_size(df.sparkSession)
    moments_sql = ", ".join(_moments(f"double(`{name}`)") for name in features)
    by_label_df = df.groupBy(*keys, "label").agg(
        count("*").alias("n"), expr(f"array({moments_sql}) AS by_feature")
    )
    moments_df = by_label_df.select(
        "*", posexplode("by_feature").alias("feature_no", "moments")
    )
    return moments_df.select(*keys, "label", "n", "feature_no", "moments.*")


def _moments(value_sql: str) -> str:
    """Build SQL for the mean and variance. A constant's mean uses max to avoid rounding error."""
    variance = f"coalesce(var_samp({value_sql}), 0D)"
    mean = f"IF({variance} = 0, max({value_sql}), sum({value_sql}) / count(*))"
    return f"named_struct('mean', {mean}, 'variance', {variance})"


def statistics_from_moments(
    moments_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute ``feature_statistics`` from the output of ``label_moments``."""
    feature_names = posexplode(lit(list(features))).alias("feature_no", "feature")
    all_features_df = moments_df.sparkSession.range(0, 1, 1, 1).select(feature_names)
    combined_df = (
        moments_df.unionByName(all_features_df, allowMissingColumns=True)
        .groupBy("feature_no")
        .agg(
            F.max("feature").alias("feature"),
            expr("coalesce(max(n) FILTER (WHERE label = 0), 0) AS n_down"),
            expr("coalesce(max(n) FILTER (WHERE label = 1), 0) AS n_up"),
            expr("max(mean) FILTER (WHERE label = 0) AS mean_down"),
            expr("max(mean) FILTER (WHERE label = 1) AS mean_up"),
            expr("sum(n) AS n"),
            expr("sum((n - 1) * variance) AS within"),
        )
    )
    mean_diff = "coalesce(mean_up - mean_down, 0)"
    ss_between = f"n_down / n * n_up * pow({mean_diff}, 2)"
    return combined_df.selectExpr(
        *("feature_no", "feature", "n_down", "n_up", "mean_down", "mean_up"),
        f"IF(least(n_down, n_up) > 0, try_divide({ss_between} * (n - 2), within), NULL) AS f_score",
        f"coalesce(mean_down, mean_up) + n_up / n * {mean_diff} AS mean",
        f"sqrt((within + {ss_between}) / n) AS deviation",
    )


def select_best_features(
    stats_df: DataFrame, keep: int = N_SELECTED_FEATURES
) -> DataFrame:
    """Select the top ``keep`` features by F-score, adding ``rank`` and column-order ``slot``.

    Undefined scores rank last, and ties go to the higher ``feature_no``.
    """
    score = nanvl("f_score", lit(None))
    by_score = Window.orderBy(score.desc_nulls_last(), desc("feature_no"))
    top_df = stats_df.withColumn("rank", row_number().over(by_score)).filter(
        col("rank") <= keep
    )
    return top_df.withColumn("slot", row_number().over(Window.orderBy("feature_no")))
