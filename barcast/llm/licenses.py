"""License detection by TF-IDF cosine similarity to templates, with directory-based inheritance.

Uses only built-in Spark functions. Notices are extracted before any shuffle, and identical
notices are deduplicated before scoring.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    ln,
    lower,
    max_by,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    split,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from barcast.llm.frames import join_lookup, pack_columns, text_or_empty, unpack_columns
from barcast.llm.license_texts import PROPRIETARY, TEMPLATES
from barcast.sources.scratch import materialize

Templates = Sequence[tuple[str, str]]

UNRECOGNIZED = "NOASSERTION"
_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)(-[^/]*|\.lesser|\.txt|\.md|\.rst)?$"
)
# A passage must contain one of these keywords to be a candidate license notice.
_LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[sc]|copyright|rights reserved|redistribut|permission|public domain"
)
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_BREAK = r"\n|(?<=[.;])\s++(?=\p{L})"


def scan_licenses(
    files: DataFrame,
    templates: Templates = TEMPLATES,
    min_cosine: float = 0.55,
    path_col: str = "path",
    text_col: str = "text",
) -> DataFrame:
    """Detect each file's license, adding ``license``, ``cosine``, ``origin`` and ``declared_in``.

    Candidate notices are the paragraphs and sentences anywhere in a file that contain a license
    keyword, plus the full text of license files (LICENSE, COPYING, etc.). They are compared with
    ``templates`` (license, text) using TF-IDF on unigrams and bigrams, with IDF computed over the
    templates. Among matches of at least ``min_cosine``, a license grant takes precedence over
    "all rights reserved"; ties are broken by highest cosine, then by license name. A matched file
    has ``origin`` "notice" or "license_file". ``declared_in`` is the path of the declaring file.

    An unmatched file inherits the best match from the nearest enclosing directory that has a
    license file, with origin "inherited". An unmatched license file is ``UNRECOGNIZED``, which is
    also inherited and overrides licenses higher in the tree. For all other files, the four columns
    are null.

    Paths are split on "/", ignoring empty segments. A file with a null path neither inherits nor
    propagates a license; one with null or empty text can still inherit. Duplicate rows get
    identical results.
    """
    path = col(path_col)
    text = text_or_empty(text_col)
    is_license_file = coalesce(path.rlike(_LICENSE_FILE_PATTERN), lit(False))
    segments = array_remove(split(path, "/"), "")
    keys = {
        "path": path,
        "folder": F.slice(segments, 1, greatest(size(segments) - 1, lit(0))),
        "content": struct(
            sha2(text, 256).alias("sha"), is_license_file.alias("is_license")
        ),
    }
    listing = materialize(
        pack_columns(
            files, **keys, notices=_extract_notices(text, is_license_file)
        ).drop("row")
    )
    declared = materialize(_find_declared_licenses(listing, templates, min_cosine))

    joined = join_lookup(pack_columns(files, **keys), declared, ["content"], "path")
    joined = join_lookup(
        joined, _find_inherited_licenses(listing, declared), ["folder"], "content"
    )
    direct_match = when(col("match").isNotNull(), struct("match", "path"))
    resolved = coalesce(direct_match, "grant")
    origin = when(col("content.is_license"), "license_file").when(
        direct_match.isNotNull(), "notice"
    )
    return unpack_columns(
        joined,
        license=resolved["match"].license,
        cosine=-resolved["match"].minus_cosine,
        origin=origin.when(resolved.isNotNull(), "inherited"),
        declared_in=resolved.path,
    )


def _extract_notices(text: Column, is_license_file: Column) -> Column:
    def find_keyword_passages(separator: str) -> Column:
        return F.filter(
            split(text, separator),
            lambda passage: passage.rlike(_LICENSE_KEYWORD_PATTERN),
        )

    full_text = array_compact(array(when(is_license_file, text)))
    passages = concat(
        full_text,
        find_keyword_passages(_PARAGRAPH_BREAK),
        find_keyword_passages(_SENTENCE_BREAK),
    )
    return when(
        is_license_file | text.rlike(_LICENSE_KEYWORD_PATTERN), array_distinct(passages)
    )


def _term_frequencies(passages: DataFrame) -> DataFrame:
    """Return log-scaled unigram and bigram frequencies as (passage, term, frequency)."""
    normalized = regexp_replace(lower("text"), "licenc", "licens")
    words = regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)
    bigrams = zip_with(
        "words", F.slice("words", 2, size("words")), lambda a, b: concat(a, lit(" "), b)
    )
    return (
        passages.select("passage", words.alias("words"))
        .select(
            "passage", explode(concat("words", array_compact(bigrams))).alias("term")
        )
        .groupBy("passage", "term")
        .agg((1 + ln(count("*"))).alias("frequency"))
    )


def _idf(n_templates_with_term: Column, templates: Templates) -> Column:
    return 1 + ln((1 + len(templates)) / (1 + n_templates_with_term))


def _norms(weights: DataFrame) -> DataFrame:
    return weights.groupBy("passage").agg(sqrt(F.sum(F.pow("weight", 2))).alias("norm"))


def _build_template_index(spark: SparkSession, templates: Templates) -> DataFrame:
    """Build an inverted index of each term's IDF (``rarity``) and L2-normalized template weights."""
    licenses, texts = (get(lit(list(field)), "no") for field in zip(*templates))
    template_ids = spark.range(len(templates), numPartitions=1).selectExpr(
        "int(id) AS no"
    )
    template = struct("no", licenses.alias("license"))
    terms = _term_frequencies(
        template_ids.select(template.alias("passage"), texts.alias("text"))
    )
    term_idfs = terms.groupBy("term").agg(_idf(count("*"), templates).alias("rarity"))
    weights = terms.join(term_idfs, "term").withColumn(
        "weight", expr("frequency * rarity")
    )
    posting = struct(col("passage").alias("template"), expr("weight / norm AS unit"))
    return (
        weights.join(_norms(weights), "passage")
        .groupBy("term", "rarity")
        .agg(collect_list(posting).alias("postings"))
    )


def _match_struct(license: Column, cosine: Column) -> Column:
    """Build a match struct whose ascending sort order puts the best match first."""
    rank = when(license == UNRECOGNIZED, 2).when(license == PROPRIETARY, 1).otherwise(0)
    fields = (
        rank.alias("rank"),
        (-cosine).alias("minus_cosine"),
        license.alias("license"),
    )
    return struct(*fields)


def _find_declared_licenses(
    listing: DataFrame, templates: Templates, min_cosine: float
) -> DataFrame:
    """Return (content, match) for license files and other files with a recognized notice."""
    notices = listing.select("content", explode("notices").alias("text"))
    notices = notices.withColumn("passage", xxhash64("text"))
    # Safe to broadcast: the index scales with the templates, which already fit in driver memory.
    index = broadcast(
        materialize(_build_template_index(listing.sparkSession, templates))
    )
    idf = coalesce("rarity", _idf(lit(0), templates))
    weights = (
        _term_frequencies(notices.select("passage", "text").distinct())
        .join(index, "term", "left")
        .withColumn("weight", col("frequency") * idf)
    )
    best_matches = (
        weights.select("passage", "weight", inline("postings"))
        .groupBy("passage", "template")
        .agg(F.sum(expr("weight * unit")).alias("product"))
        .join(_norms(weights), "passage")
        # Round so that floating-point summation order does not affect tie-breaking.
        .withColumn("cosine", F.round(expr("product / norm"), 6))
        .filter(col("cosine") >= min_cosine)
        .groupBy("passage")
        .agg(
            F.min(_match_struct(col("template.license"), col("cosine"))).alias("match")
        )
    )
    matched = join_lookup(
        notices.drop("text").distinct(), best_matches, ["passage"], "content", "inner"
    )
    no_match = _match_struct(lit(UNRECOGNIZED), lit(None).cast("double"))
    return (
        matched.select("content", "match")
        .union(listing.filter("content.is_license").select("content", no_match))
        .groupBy("content")
        .agg(F.min("match").alias("match"))
    )


def _find_inherited_licenses(listing: DataFrame, declared: DataFrame) -> DataFrame:
    """Return (folder, grant) with the best license file in each folder or its nearest ancestor."""
    folder_licenses = (
        join_lookup(
            listing.filter("content.is_license"), declared, ["content"], "path", "inner"
        )
        .groupBy(col("folder").alias("ancestor"))
        .agg(F.min(struct("match", "path")).alias("grant"))
    )
    ancestors = (
        listing.select("folder")
        .distinct()
        .withColumn("depth", explode(sequence(lit(0), size("folder"))))
        .withColumn("ancestor", F.slice("folder", 1, col("depth")))
    )
    return (
        join_lookup(ancestors, folder_licenses, ["ancestor"], "folder", "inner")
        .groupBy("folder")
        .agg(max_by("grant", "depth").alias("grant"))
    )
