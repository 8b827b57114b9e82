"""Predefined queries over a directory of corpus tables (see ``barcast.llm.tables``).

Every query takes ``(spark, sf_dir)``, reads its tables in full and uses its operator's defaults.
The ``*_SQL`` constants are DuckDB reference queries that tests use to check all or part of a result.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    sha2,
    size,
    transform,
)

from barcast.llm.decontamination import find_leaks
from barcast.llm.frames import text_or_empty
from barcast.llm.jaccard import jaccard_classes
from barcast.llm.mixing import mix_sources
from barcast.llm.quality import fit_quality, grade_quality
from barcast.llm.repetition import count_repeated_lines, count_symbols, limit_repetition
from barcast.llm.secret_scan import scan_history
from barcast.llm.tables import load, quality_ratings
from barcast.llm.token_counts import count_tokens
from barcast.llm.toxicity import fit_severity, grade_flags, score_toxicity
from barcast.sources.scratch import create_scratch_folder

CONTEXT_TOKENS = 4096
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
BASE_SECRETS = ("assign", "access", "hex")


def toxicity_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's expected toxicity severity with a model fitted on the labelled ones."""
    docs = load(spark, sf_dir, "documents").select("doc_id", "text")
    model = fit_severity(docs, grade_flags(docs, load(spark, sf_dir, "labels")))
    return score_toxicity(docs, model).drop("text")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    counts = count_tokens(load(spark, sf_dir, "documents"))
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks", "overlap_chars"
    )


def quality_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's expected quality grade and whether it likely grades above junk."""
    docs = load(spark, sf_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, quality_ratings(load(spark, sf_dir, "labels")))
    return grade_quality(docs, model).drop("text")


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and link count.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 80%.
    """
    return jaccard_classes(load(spark, sf_dir, "documents"))


JACCARD_COMPONENTS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[start:start + 4], ' ')
        FOR start IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    WHERE a.doc_id != b.doc_id GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))),
reached AS (
    SELECT doc_id AS origin, doc_id FROM documents
    UNION SELECT origin, other FROM reached JOIN links USING (doc_id))
SELECT origin AS doc_id, (SELECT count(*) FROM shingles WHERE doc_id = origin) AS n_shingles,
    min(reached.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE doc_id = origin) AS n_links
FROM reached GROUP BY origin"""


def repetition_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition metrics, and whether it passes the rules.

    ``base_failed`` flags a text that is too short or has too many of its words inside repeats.
    Such a text is never kept; all others are checked against the ``limit_repetition`` thresholds.
    """
    text = text_or_empty("text")
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | is_repetitive
    return limit_repetition(load(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        count_symbols(text).alias("n_symbols"),
        count_repeated_lines(text).alias("n_dup_lines"),
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & col("kept")).alias("kept"),
        "n_repeats",
        "longest_repeat",
        "covered_fraction",
    )


REPETITION_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [one FOR one IN split(body, chr(10)) IF regexp_matches(one, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
        unnest([words[at_word:at_word + 4] FOR at_word IN range(1, len(words) - 3)]) AS five
    FROM texts),
repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n
    FROM repeated, range(5) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)"""


def poisson_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(load(spark, sf_dir, "documents"))


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan each document for secrets, using a new ledger and the document id as the path.

    The three base kinds are counted and their spans hashed, so that runs with different additional
    rules can be compared. ``spans`` lists all findings as ``kind:start:end``.
    """

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end))
        return array_join(spans, ",")

    docs = load(spark, sf_dir, "documents")
    return scan_history(
        docs, f"{create_scratch_folder(spark)}/ledger", path_col="doc_id"
    ).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_SECRETS
        ),
        sha2(format_spans(filter_findings(*BASE_SECRETS)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


SECRET_COUNTS_SQL = """
SELECT doc_id,
    len([value FOR value IN regexp_extract_all(body,
        '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)', 2)
        IF len(value) >= 6]) AS n_assign,
    len([run FOR run IN regexp_extract_all(body, 'AKIA[A-Z0-9]+') IF len(run) >= 20]) AS n_access,
    len([run FOR run IN regexp_extract_all(body, '[0-9a-f]+') IF len(run) >= 24]) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)"""


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched items and their similarity."""
    docs, benchmark = (load(spark, sf_dir, name) for name in ("documents", "benchmark"))
    return find_leaks(docs, benchmark).select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        array_max("leaks.similarity").alias("similarity"),
        "leaks",
    )


_PLAIN_TEXT_SQL = (
    r"regexp_replace(lower(' ' || text || ' '), '[^\pL\pN\pM]+', ' ', 'g') AS plain"
)
WHOLE_ITEM_COPIES_SQL = f"""
SELECT doc_id, item_id
FROM (SELECT doc_id, {_PLAIN_TEXT_SQL} FROM documents) AS document
JOIN (SELECT item_id, {_PLAIN_TEXT_SQL} FROM benchmark) AS item
ON contains(document.plain, item.plain)"""
