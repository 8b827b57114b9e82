"""Training data preparation: splits, sampling, class weights, feature selection and scaling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, get, lit

from barcast.operators import splits
from barcast.operators.cleaning import clip
from barcast.operators.selection import (
    select_best_features,
    class_balance,
    feature_statistics,
)
from barcast.operators.slicing import with_position
from barcast.plans.training import prepare_tables
from barcast.queries.dataset import (
    CLIPPED_SQL,
    FEATURES_SQL,
    STORED_DATASET_SQL,
    load_stored_dataset,
)
from barcast.schemas import (
    BAR_KEY,
    FEATURES,
    N_SELECTED_FEATURES,
    STORED_SERIES,
    SeriesSpec,
)
from barcast.sources.scratch import materialize, create_scratch_folder
from barcast.sources.tables import load, write_table

__all__ = [
    "anova_f_scores",
    "class_weights",
    "prepare_training_set",
    "sample_training_rows",
    "select_k_best",
    "split_by_position",
    "split_by_time",
    "walk_forward_folds",
    "walk_forward_folds_by_time",
]

SAMPLE_SIZES = (500_000, 5_000)
_GLOBAL_SERIES = SeriesSpec((), STORED_SERIES.columns)


def _load_labelled_rows(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    return materialize(
        load_stored_dataset(spark, sf_dir).select(*BAR_KEY, "label", *columns)
    )


def _load_train_rows(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    df = _load_labelled_rows(spark, sf_dir, *columns)
    (split,) = splits.splits_by_position(df, _GLOBAL_SERIES.order, splits.holdout_start)
    return df.filter(split.train)


def _build_time_holdout(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, Column, splits.Split]:
    known_label_df = load_stored_dataset(spark, sf_dir).filter(
        "known_label IS NOT NULL"
    )
    df = materialize(known_label_df.select(*BAR_KEY, "label", "next_time"))
    (cutoff_time,) = splits.start_times(df, splits.holdout_start)
    return df, cutoff_time, *splits.splits_by_time([cutoff_time])


def split_by_position(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order rows by symbol and time, then assign the first 80% to train and the rest to test."""
    df = _load_labelled_rows(spark, sf_dir)
    (split,) = splits.expanding_splits(col("row_no"), splits.holdout_start(df.count()))
    return with_position(df, _GLOBAL_SERIES, "row_no").withColumn("split", split.role())


_POSITION_SPLIT_SQL = f"""
SELECT *, row_number() OVER (ORDER BY symbol, bar_time, bar_id) - 1 AS row_no,
    if(row_no < 4 * count(*) OVER () // 5, 'train', 'test') AS split
FROM ({STORED_DATASET_SQL})"""
_TRAIN_SQL = f"SELECT * FROM ({_POSITION_SPLIT_SQL}) WHERE split = 'train'"
SPLIT_BY_POSITION_SQL = f"""
SELECT bar_id, symbol, bar_time, label, row_no, split FROM ({_POSITION_SPLIT_SQL})"""


def split_by_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hold out the latest 20% for testing and purge earlier rows whose labels use that period."""
    df, cutoff_time, split = _build_time_holdout(spark, sf_dir)
    role = split.role(otherwise="purged")
    return df.select(
        *BAR_KEY, "label", cutoff_time.alias("cut_time"), role.alias("split")
    )


_TIME_SPLIT_SQL = f"""
WITH known AS (SELECT * FROM ({STORED_DATASET_SQL}) WHERE known_label IS NOT NULL),
cut AS (
    SELECT *, (SELECT list_sort(list(bar_time))[4 * count(*) // 5 + 1] FROM known) AS cut_time
    FROM known)
SELECT *, CASE WHEN bar_time >= cut_time THEN 'test' WHEN next_time >= cut_time THEN 'purged'
    ELSE 'train' END AS split
FROM cut"""
SPLIT_BY_TIME_SQL = f"""
SELECT bar_id, symbol, bar_time, label, cut_time, split FROM ({_TIME_SPLIT_SQL})"""


def sample_training_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw seeded uniform samples of exactly 500,000 and 5,000 training rows, or all if fewer."""
    sampled_df = splits.sample_rows(
        _load_train_rows(spark, sf_dir), ["bar_id"], max(SAMPLE_SIZES)
    )
    samples = sampled_df.withColumn("cap", explode(lit(list(SAMPLE_SIZES)))).filter(
        "draw_no <= cap"
    )
    return samples.select("cap", col("draw_no").cast("int"), *BAR_KEY, "label")


def walk_forward_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign the training rows to five expanding-window folds by row position."""
    train_df = _load_train_rows(spark, sf_dir)
    folds = splits.expanding_splits(col("row_no"), splits.fold_starts(train_df.count()))
    assignments = splits.assign_folds(
        with_position(train_df, _GLOBAL_SERIES, "row_no"), folds
    )
    return assignments.select("fold", "bar_id", "row_no", "role")


WALK_FORWARD_FOLDS_SQL = f"""
WITH sized AS (SELECT bar_id, row_no, count(*) OVER () AS n FROM ({_TRAIN_SQL})),
repeated AS (SELECT *, n // 6 AS m, unnest([0, 1, 2, 3, 4]) AS fold FROM sized)
SELECT fold, bar_id, row_no, if(row_no < n - (5 - fold) * m, 'train', 'test') AS role
FROM repeated WHERE m > 0 AND row_no < n - (4 - fold) * m"""


def walk_forward_folds_by_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the chronological training set into five expanding-window folds with no look-ahead."""
    df, _, split = _build_time_holdout(spark, sf_dir)
    train_df = df.filter(split.train)
    start_times = splits.start_times(train_df, splits.fold_starts)
    start_time = get(array(*start_times).cast("array<timestamp_ntz>"), col("fold"))
    assignments = splits.assign_folds(train_df, splits.splits_by_time(start_times))
    return assignments.select(
        "fold", "bar_id", "bar_time", start_time.alias("start_time"), "role"
    )


WALK_FORWARD_FOLDS_BY_TIME_SQL = f"""
WITH train AS (SELECT * FROM ({_TIME_SPLIT_SQL}) WHERE split = 'train'),
sorted AS (SELECT list_sort(list(bar_time)) AS times, count(*) AS n FROM train HAVING n >= 6),
starts AS (
    SELECT fold, times[n - (5 - fold) * (n // 6) + 1] AS start_time,
        coalesce(times[n - (4 - fold) * (n // 6) + 1], 'infinity') AS end_time
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS fold FROM sorted))
SELECT fold, bar_id, bar_time, start_time, if(bar_time < start_time, 'train', 'test') AS role
FROM train JOIN starts
    ON next_time < start_time OR bar_time >= start_time AND bar_time < end_time"""


def class_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count training rows per label and compute balanced class weights."""
    return class_balance(_load_train_rows(spark, sf_dir))


CLASS_WEIGHTS_SQL = f"""
SELECT label, count(*) AS n_rows, n_rows / sum(n_rows) OVER () AS share,
    sum(n_rows) OVER () / (count(*) OVER () * n_rows) AS weight
FROM ({_TRAIN_SQL}) GROUP BY label"""


def anova_f_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each raw feature's class means and ANOVA F-score on the training rows."""
    statistics = feature_statistics(_load_train_rows(spark, sf_dir, *FEATURES))
    return statistics.select("feature", "mean_down", "mean_up", "f_score")


def _f_scores_sql(feature_exprs: str) -> str:
    return f"""
WITH centred AS (
    SELECT feature, label, value, avg(value) OVER (PARTITION BY feature) AS overall,
        avg(value) OVER (PARTITION BY feature, label) AS own
    FROM (SELECT label, {feature_exprs} FROM ({_TRAIN_SQL}))
        UNPIVOT (value FOR feature IN ({FEATURES_SQL})))
SELECT feature,
    avg(value) FILTER (label = 0) AS mean_down, avg(value) FILTER (label = 1) AS mean_up,
    CASE WHEN count(DISTINCT label) = 2 THEN
        sum(pow(own - overall, 2)) * (count(*) - 2) / nullif(sum(pow(value - own, 2)), 0)
    END AS f_score
FROM centred GROUP BY feature"""


ANOVA_F_SCORES_SQL = _f_scores_sql(FEATURES_SQL)


def select_k_best(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the top 15 features by F-score on clipped training rows and save in slot order."""
    top_features = select_best_features(
        feature_statistics(clip(_load_train_rows(spark, sf_dir, *FEATURES)))
    )
    selected = top_features.select(
        "feature", "slot", "rank", "f_score"
    ).sortWithinPartitions("slot")
    return write_table(selected, f"{create_scratch_folder(spark)}/selected_features")


SELECT_K_BEST_SQL = f"""
WITH ranked AS (
    SELECT *, list_position({list(FEATURES)}, feature) AS place,
        (row_number() OVER (ORDER BY round(f_score, 6) DESC NULLS LAST, place DESC))::INTEGER
            AS rank
    FROM ({_f_scores_sql(CLIPPED_SQL)}))
SELECT feature, (row_number() OVER (ORDER BY place))::INTEGER AS slot, rank, f_score
FROM ranked WHERE rank <= {N_SELECTED_FEATURES}"""


def prepare_training_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clip, select and standardize train and test features, fitting on the training rows only."""
    return prepare_tables(
        load(spark, sf_dir, "price_bars"), create_scratch_folder(spark)
    )


PREPARE_TRAINING_SET_SQL = f"""
WITH clipped AS (SELECT bar_id, split, label, {CLIPPED_SQL} FROM ({_POSITION_SPLIT_SQL})),
scaled AS (
    SELECT bar_id, split, label, slot,
        (value - avg(value) FILTER (split = 'train') OVER w)
            / coalesce(nullif(stddev_pop(value) FILTER (split = 'train') OVER w, 0), 1) AS z
    FROM (SELECT * FROM clipped UNPIVOT (value FOR feature IN ({FEATURES_SQL})))
        JOIN ({SELECT_K_BEST_SQL}) USING (feature)
    WINDOW w AS (PARTITION BY feature))
SELECT bar_id, split, label,
    {", ".join(f"max(z) FILTER (slot = {s + 1}) AS z{s + 1}" for s in range(N_SELECTED_FEATURES))}
FROM scaled GROUP BY bar_id, split, label"""
