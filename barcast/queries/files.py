"""Queries for validating and loading price files stored as table rows."""

from pyspark.sql import DataFrame, SparkSession

from barcast.functions.price_csv import HEADER_NAMES
from barcast.plans.ingest import assign_bar_ids, screen_files
from barcast.queries.indicators import FINITE_PRICES_SQL
from barcast.schemas import PRICE_COLUMNS, OHLCV_COLUMNS
from barcast.sources.price_files import first_files, read_bars
from barcast.sources.scratch import materialize, create_scratch_folder
from barcast.sources.tables import load

__all__ = ["limit_sources", "store_file_bars", "validate_price_files"]

PRICE_FILES_SQL = r"""
SELECT file_path, file_text,
    replace(string_split(file_path, '/')[-1], '.us.txt', '') AS symbol
FROM price_files
WHERE ends_with(file_path, '.txt') AND NOT regexp_matches(file_path, '(^|/)\.')"""

_NAMED_FIELDS_SQL = ", ".join(
    f"body.fields[list_position(head.fields, '{header}')] AS {name}"
    for name, header in HEADER_NAMES.items()
)
_FILE_LINES_SQL = rf"""
files AS ({PRICE_FILES_SQL}),
texts AS (
    SELECT file_path, symbol, list_filter(
        regexp_split_to_array(regexp_replace(file_text, '^\x{{FEFF}}', ''), '\r?\n'),
        lambda line: line != '') AS lines
    FROM files),
numbered AS (
    SELECT file_path, symbol, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no
    FROM texts),
split AS (
    SELECT * EXCLUDE (line), list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: regexp_replace(field, '^"(.*)"$', '\1')) AS fields
    FROM numbered),
head AS (SELECT file_path, fields FROM split WHERE line_no = 0),
data_lines AS (
    SELECT file_path, line_no, symbol, len(body.fields) > len(head.fields) AS is_long,
        {_NAMED_FIELDS_SQL}
    FROM split body JOIN head USING (file_path) WHERE line_no > 0),
findings AS (
    SELECT file_path, count(*) AS n_lines, bool_or(is_long) AS is_long,
        bool_or(list_bool_or(list_transform([{", ".join(OHLCV_COLUMNS)}], lambda v: NOT regexp_full_match(
            v, '|NA|N/A|NaN|null|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')))) AS is_bad
    FROM data_lines GROUP BY file_path),
statuses AS (
    SELECT file_path,
        CASE WHEN fields IS NULL THEN 'empty'
            WHEN NOT list_has_all(fields, {list(HEADER_NAMES.values())}) THEN 'missing_column'
            WHEN is_long THEN 'too_many_fields'
            WHEN is_bad THEN 'bad_number'
            ELSE 'ok' END AS status,
        coalesce(n_lines, 0) AS n_lines
    FROM files LEFT JOIN head USING (file_path) LEFT JOIN findings USING (file_path))"""

FILE_BARS_SQL = rf"""
WITH {_FILE_LINES_SQL},
typed AS (
    SELECT file_path, line_no, symbol,
        CASE WHEN regexp_full_match(bar_time, '\d{{4}}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
            THEN try_cast(bar_time AS TIMESTAMP) END AS bar_time,
        {", ".join(f"try_cast({name} AS DOUBLE) AS {name}" for name in PRICE_COLUMNS)},
        try_cast(trunc(try_cast(volume AS DOUBLE)) AS BIGINT) AS volume
    FROM data_lines JOIN statuses USING (file_path) WHERE status = 'ok')
SELECT * REPLACE ({FINITE_PRICES_SQL}) FROM typed"""


def validate_price_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each price file against the bar schema and return its status and data line count."""
    _, statuses = screen_files(
        load(spark, sf_dir, "price_files"), create_scratch_folder(spark)
    )
    return statuses


VALIDATE_PRICE_FILES_SQL = f"WITH {_FILE_LINES_SQL} SELECT * FROM statuses"


def limit_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read bars from the first 100 price files by path, for a quick, deterministic preview."""
    files = first_files(load(spark, sf_dir, "price_files"), 100)
    bars = read_bars(files, ["file_path", "file_no"])
    return bars.select(
        "file_path", "line_no", "file_no", "symbol", "bar_time", *OHLCV_COLUMNS
    )


LIMIT_SOURCES_SQL = f"""
WITH places AS (
    SELECT file_path, (row_number() OVER (ORDER BY file_path))::INTEGER AS file_no
    FROM ({PRICE_FILES_SQL}))
SELECT file_path, line_no, file_no, symbol, bar_time, {", ".join(OHLCV_COLUMNS)}
FROM ({FILE_BARS_SQL}) JOIN places USING (file_path) WHERE file_no <= 100"""


def store_file_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert all valid price files to stored bars, assigning IDs in file and line order."""
    bars = materialize(read_bars(load(spark, sf_dir, "price_files")))
    return assign_bar_ids(bars, create_scratch_folder(spark))


STORE_FILE_BARS_SQL = f"""
SELECT row_number() OVER (ORDER BY file_path, line_no) - 1 AS bar_id, symbol, bar_time,
    {", ".join(OHLCV_COLUMNS)}
FROM ({FILE_BARS_SQL})"""
