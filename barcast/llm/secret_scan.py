"""Incremental secret scanning over every version of every file, using a ledger to avoid rescans.

A text is identified by its SHA-256 (its *blob*), and a rule by a digest of its definition (its
*version*). The ledger records the rule versions each blob was scanned with and the match offsets,
never the matched text. Only built-in Spark functions are used.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    inline,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from barcast.llm.frames import (
    join_lookup,
    fits_broadcast,
    pack_columns,
    text_or_empty,
    unpack_columns,
)
from barcast.sources.scratch import materialize
from barcast.sources.tables import Table


@dataclass(frozen=True)
class Rule:
    """Detects one kind of secret as the leftmost, non-overlapping matches of a Java regex.

    A match whose ``group`` is shorter than ``min_length`` is dropped, but still consumes its text.
    The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Assignments to sensitive variable names, and the published formats of common credentials.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule(
        "private_key",
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY)-----[^-]++-----END \1-----",
    ),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_login", r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)"),
)
_FINDINGS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"


def scan_history(
    file_versions: DataFrame,
    ledger_path: str,
    rules: Sequence[Rule] = RULES,
    path_col: str = "path",
    text_col: str = "text",
) -> DataFrame:
    """Update the ledger, and add ``blob`` and ``findings`` to every row of ``file_versions``.

    ``findings`` lists (kind, start, end) with end-exclusive code point offsets, sorted by start and
    then by position in ``rules``; kinds may overlap. Findings from earlier rule versions are
    excluded. Rows with identical text, including duplicate rows, share one scan. A null text is
    treated as empty and has no findings. Paths may be null, and other columns, such as a commit,
    pass through.
    """
    update_ledger(file_versions, ledger_path, rules, text_col)
    rule_position = array_position(_versions(rules), col("rule")).cast("int")
    kind = element_at(lit([rule.kind for rule in rules]), col("rule_no")).alias("kind")
    sorted_findings = sort_array(collect_list(struct("start", "rule_no", "finding")))
    findings = (
        Table(file_versions.sparkSession, ledger_path)
        .read()
        .select("blob", inline("matches"))
        .withColumn("rule_no", rule_position)
        .filter("rule_no > 0")
        .withColumn("finding", struct(kind, "start", "end"))
        .groupBy("blob")
        .agg(sorted_findings.finding.alias("findings"))
    )
    packed = pack_columns(file_versions, blob=_blob_hash(text_col), path=col(path_col))
    return unpack_columns(
        join_lookup(packed, findings, ["blob"], "path"),
        blob=col("blob"),
        findings=coalesce("findings", array().cast(_FINDINGS_SCHEMA)),
    )


def update_ledger(
    file_versions: DataFrame,
    ledger_path: str,
    rules: Sequence[Rule] = RULES,
    text_col: str = "text",
) -> int:
    """Scan the (blob, rule version) pairs missing from the ledger, and return their count.

    A run atomically appends one part of (blob, rules, matches) rows to the ledger.
    """
    ledger = Table(file_versions.sparkSession, ledger_path)
    texts = file_versions.select(
        _blob_hash(text_col).alias("blob"), text_or_empty(text_col).alias("text")
    )
    pending = texts.select("blob").distinct().withColumn("rules", _versions(rules))
    if ledger.exists():
        scanned = (
            ledger.read()
            .groupBy("blob")
            .agg(flatten(collect_list("rules")).alias("seen"))
        )
        pending_rules = coalesce(array_except("rules", "seen"), "rules").alias("rules")
        pending = (
            pending.join(scanned, "blob", "left")
            .select("blob", pending_rules)
            .filter("size(rules) > 0")
        )
    pending = materialize(pending)
    n_pairs = pending.agg(F.sum(size("rules"))).collect()[0][0] or 0
    if n_pairs or not ledger.exists():
        # Both branches shuffle the texts at most once, after map-side deduplication.
        if fits_broadcast(pending):
            pending_texts = texts.join(broadcast(pending), "blob").dropDuplicates(
                ["blob"]
            )
        else:
            pending_texts = texts.dropDuplicates(["blob"]).join(pending, "blob")
        ledger.append(
            pending.join(_find_matches(pending_texts, rules), "blob", "left"),
            f"scan-{uuid4().hex}",
        )
    return n_pairs


def redact(text: Column, findings: Column, placeholder: str = "[REDACTED]") -> Column:
    """Replace each run of overlapping or adjacent findings in the text with one placeholder."""

    def join_gaps(context: Column) -> Column:
        gaps = zip_with(
            context.ends,
            context.starts,
            lambda end, start: when(
                start > end,
                array_join(F.slice(context.chars, end + 2, start - end), ""),
            ),
        )
        return array_join(gaps, placeholder)

    # With starts and ends sorted independently, unredacted text lies between an end and the next
    # start. Padding both sides with an empty string guarantees a leading and a trailing gap.
    padding = array(lit(""))
    context = struct(
        concat(padding, split(make_valid_utf8(text), ""), padding).alias("chars"),
        array_prepend(sort_array(findings.end.cast("array<int>")), -1).alias("ends"),
        array_append(findings.start.cast("array<int>"), octet_length(text) + 1).alias(
            "starts"
        ),
    )
    return when(size(findings) > 0, transform(array(context), join_gaps)[0]).otherwise(
        text
    )


def _blob_hash(text_col: str) -> Column:
    return sha2(text_or_empty(text_col), 256)


def _versions(rules: Sequence[Rule]) -> Column:
    return lit([rule.version for rule in rules])


def _find_matches(pending_texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return (blob, matches) for texts that match any of their pending ``rules``.

    Spark's regex functions don't report each match's offsets, so they are derived from a running
    sum of the lengths of the matches and of the gaps between them.
    """

    def apply_rule(rule: Rule) -> Column:
        segments = arrays_zip(
            split("text", rule.pattern).alias("gap"),
            regexp_extract_all("text", lit(rule.pattern), 0).alias("match"),
            regexp_extract_all("text", lit(rule.pattern), rule.group).alias("secret"),
        )
        lengths = transform(
            segments,
            lambda segment: struct(
                length(segment["gap"]).alias("gap"),
                length(segment["match"]).alias("length"),
                (length(segment["secret"]) >= rule.min_length).alias("counts"),
            ),
        )
        applies = array_contains("rules", rule.version) & col("text").rlike(
            rule.pattern
        )
        return struct(
            lit(rule.version).alias("rule"), when(applies, lengths).alias("steps")
        )

    match_window = Window.partitionBy("blob", "rule").orderBy("no")
    end_offset = F.sum(col("step.gap") + col("step.length")).over(match_window)
    return (
        pending_texts.select("blob", inline(array(*map(apply_rule, rules))))
        .select("blob", "rule", posexplode("steps").alias("no", "step"))
        .withColumn("end", end_offset)
        .filter("step.counts")
        .withColumn("start", col("end") - col("step.length"))
        .groupBy("blob")
        .agg(collect_list(struct("rule", "start", "end")).alias("matches"))
    )
