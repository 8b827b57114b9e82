"""Queries for building, refreshing, trimming and profiling the labelled feature dataset."""

from pyspark.sql import DataFrame, SparkSession

from barcast.operators.cleaning import clip
from barcast.operators.features import labelled_dataset, get_latest_rows
from barcast.operators.profiling import percentiles, saturation
from barcast.plans import dataset as jobs
from barcast.queries.bars import IS_COMPLETE_SQL, MERGE_LIVE_BARS_SQL
from barcast.queries.files import FILE_BARS_SQL
from barcast.queries.indicators import STORED_INDICATORS_SQL, indicators_sql
from barcast.schemas import BAR_KEY, FEATURES, OHLCV_COLUMNS
from barcast.sources.scratch import create_scratch_folder
from barcast.sources.tables import load

__all__ = [
    "align_labels",
    "build_dataset",
    "build_features",
    "clip_features",
    "clip_saturation",
    "downcast_numeric",
    "feature_quantiles_approx",
    "refresh_dataset",
    "tail_per_symbol",
]

FEATURES_SQL = ", ".join(FEATURES)
STORED_DATASET_SQL = f"SELECT * FROM ({STORED_INDICATORS_SQL}) WHERE {IS_COMPLETE_SQL}"
FILE_DATASET_SQL = f"""
SELECT * FROM ({indicators_sql(f"({FILE_BARS_SQL})", "file_path", "bar_time, line_no")})
WHERE {IS_COMPLETE_SQL}"""


def load_stored_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the complete stored bars with all features and outcomes."""
    return labelled_dataset(load(spark, sf_dir, "price_bars"))


def build_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 18 features per bar, dropping bars with any missing feature."""
    return load_stored_dataset(spark, sf_dir).select(*BAR_KEY, *FEATURES)


BUILD_FEATURES_SQL = (
    f"SELECT bar_id, symbol, bar_time, {FEATURES_SQL} FROM ({STORED_DATASET_SQL})"
)


def build_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the dataset of complete bars with OHLCV values, labels and features."""
    dataset = jobs.write_dataset(
        load(spark, sf_dir, "price_bars"), create_scratch_folder(spark)
    )
    return dataset.select(*BAR_KEY, *OHLCV_COLUMNS, "label", *FEATURES)


BUILD_DATASET_SQL = f"""
SELECT bar_id, symbol, bar_time, {", ".join(OHLCV_COLUMNS)}, label, {FEATURES_SQL}
FROM ({STORED_DATASET_SQL})"""


def refresh_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the dataset from the stored bars, then refresh it incrementally from the live feed."""
    output_dir = create_scratch_folder(spark)
    jobs.start_history(load(spark, sf_dir, "price_bars"), output_dir)
    jobs.start_live_dataset(spark, output_dir)
    return jobs.refresh_live_dataset(load(spark, sf_dir, "bar_feed"), output_dir)


REFRESH_DATASET_SQL = f"""
SELECT symbol, bar_time, close_price, label, {FEATURES_SQL}
FROM ({indicators_sql(f"({MERGE_LIVE_BARS_SQL})", order="bar_time")}) WHERE {IS_COMPLETE_SQL}"""


def align_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join the stored bars' features to labels from a newer table that includes the live feed."""
    output_dir = create_scratch_folder(spark)
    bars, feed = (load(spark, sf_dir, name) for name in ("price_bars", "bar_feed"))
    jobs.write_features_and_labels(bars, feed, output_dir)
    return jobs.pair_features_with_labels(spark, output_dir)


ALIGN_LABELS_SQL = f"""
WITH labels AS (
    SELECT symbol, bar_time, label, known_label
    FROM ({indicators_sql(f"({MERGE_LIVE_BARS_SQL})", order="bar_time")}))
SELECT bar_id, symbol, bar_time, label, known_label, {FEATURES_SQL}
FROM ({BUILD_FEATURES_SQL}) JOIN labels USING (symbol, bar_time)"""


def tail_per_symbol(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest 600 dataset rows per symbol, so long histories don't dominate training."""
    latest_rows = get_latest_rows(load_stored_dataset(spark, sf_dir), 600)
    return latest_rows.select(*BAR_KEY, "recency", "label", *FEATURES)


TAIL_PER_SYMBOL_SQL = f"""
SELECT bar_id, symbol, bar_time,
    (row_number() OVER (PARTITION BY symbol ORDER BY bar_no DESC))::INTEGER AS recency,
    label, {FEATURES_SQL}
FROM ({STORED_DATASET_SQL}) QUALIFY recency <= 600"""


def downcast_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Downcast the dataset's numeric columns and return each column's range and storage type."""
    return jobs.write_narrow_dataset(
        load(spark, sf_dir, "price_bars"), create_scratch_folder(spark)
    )


DOWNCAST_NUMERIC_SQL = f"""
WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (bar_id, symbol, bar_time))::DOUBLE FROM ({BUILD_DATASET_SQL}))
SELECT column_name, min(value) AS min_value, max(value) AS max_value,
    CASE WHEN column_name NOT IN ('volume', 'label')
            THEN if(max(abs(value)) <= 3.4028234663852886e38, 'float', 'double')
        WHEN min_value >= -128 AND max_value < 128 THEN 'tinyint'
        WHEN min_value >= -32768 AND max_value < 32768 THEN 'smallint'
        WHEN min_value >= -2147483648 AND max_value < 2147483648 THEN 'int'
        ELSE 'bigint' END AS narrow_type
FROM numbers UNPIVOT (value FOR column_name IN ({", ".join(OHLCV_COLUMNS)}, label, {FEATURES_SQL}))
GROUP BY column_name"""


def clip_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each bar's label and its features clipped to [-10, 10]."""
    return clip(load_stored_dataset(spark, sf_dir).select("bar_id", "label", *FEATURES))


CLIPPED_SQL = ", ".join(
    f"least(greatest({name}, -10), 10) AS {name}" for name in FEATURES
)
CLIP_FEATURES_SQL = f"SELECT bar_id, label, {CLIPPED_SQL} FROM ({STORED_DATASET_SQL})"


def clip_saturation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the count and share of each feature's values outside the clip range [-10, 10]."""
    return saturation(load_stored_dataset(spark, sf_dir))


CLIP_SATURATION_SQL = f"""
WITH by_symbol AS (
    SELECT feature, count(*) AS n, count(*) FILTER (value < -10.000001) AS below,
        count(*) FILTER (value > 10.000001) AS above
    FROM ({BUILD_FEATURES_SQL}) UNPIVOT (value FOR feature IN ({FEATURES_SQL}))
    GROUP BY feature, symbol)
SELECT feature, sum(n)::BIGINT AS n_rows, sum(below)::BIGINT AS n_below,
    sum(above)::BIGINT AS n_above, (n_below + n_above) / n_rows AS clipped_share,
    count(*) FILTER (n IN (below, above)) AS n_flat_symbols
FROM by_symbol GROUP BY feature"""


def feature_quantiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate percentiles per feature, for choosing clip bounds and histogram bins."""
    return percentiles(load_stored_dataset(spark, sf_dir))
