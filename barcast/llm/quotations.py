"""Convert email or forum threads to chat conversations by linking quotes to their sources.

A reply's quotes identify its parent. Quoted sentences are normalized, hashed and joined to the
messages they first appeared in; the replies are then chained in order, with their quotes stripped.
Only built-in Spark functions are used, and no step holds a whole thread in one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    get,
    inline,
    lag,
    left,
    length,
    lit,
    lower,
    ltrim,
    min_by,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from barcast.llm.frames import join_lookup, text_or_empty
from barcast.sources.scratch import materialize

_MARGIN_CHARS = " \t>"
# Attribution lines that email clients put before a quote, in English, French, German and Spanish.
_ATTRIBUTION = (
    r"(?iU)\b(?:wrote|writes|said|a écrit|schrieb[^:]{0,100}|escribió)\s?:\s*+$"
)
# Sentence-ending punctuation followed by whitespace, or a blank line. The leading character class
# rejects most positions early.
_SENTENCE_BREAK = r"[.!?\n](?:(?<!\n)\s++|(?<=\n)[ \t]*+\n)"
_TURNS_PER_BUCKET = 1 << 16


def link_replies(
    messages: DataFrame,
    thread_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Link each message to the parent it replies to, and strip its quotes.

    ``turn_col`` is an integer that increases over time within a thread. A line's quote depth is its
    number of leading ``>``. Quotes are matched per sentence, ignoring case, punctuation and
    whitespace. The parent is the earlier message in the thread that is quoted at the lowest depth,
    with ties going to the most quoted one. A sentence written in n messages has weight 1/n and is
    attributed to the first of them. A message with no quotes, or only unmatched ones, is linked to
    the previous turn.

    Returns ``message`` and ``parent``, both (thread, turn, digest), with ``by_quote``, ``role``,
    ``quote_depth`` and ``body``: the text without quotes, attribution lines or surrounding
    whitespace. Duplicate rows are dropped. Distinct messages in the same turn are ordered by
    digest. Null thread ids form one thread, a null turn sorts first, a null role stays null and a
    null text has an empty body. Other columns are ignored.
    """
    text = text_or_empty(text_col)
    message_key = struct(
        col(thread_col).alias("thread"),
        col(turn_col).cast("long").alias("turn"),
        xxhash64(role_col, text).alias("digest"),
    )
    unquoted_text = array_join(
        F.filter("blocks", lambda block: block.depth == 0).text, "\n"
    )
    keyed = messages.select(
        message_key.alias("message"), col(role_col).alias("role"), text.alias("text")
    )
    # Reduce quoted text to hashes on the map side, so it is never shuffled or stored.
    parsed = materialize(
        _parse_quote_levels(keyed)
        .select(
            "message",
            "role",
            array_max("blocks.depth").alias("quote_depth"),
            btrim(unquoted_text, lit(" \t\n")).alias("body"),
            flatten(transform("blocks", _hash_sentences)).alias("sentences"),
        )
        .dropDuplicates(["message"])
    )

    turn_keys = parsed.select(
        "message", struct("message.thread", "message.turn").alias("slot")
    )
    parents = (
        join_lookup(turn_keys, _find_previous_turns(parsed), ["slot"], "message")
        .join(_find_quoted_parents(parsed), "message", "left")
        .select(
            "message",
            coalesce("quoted", "previous").alias("parent"),
            col("quoted").isNotNull().alias("by_quote"),
        )
    )
    return parents.join(parsed.drop("sentences"), "message")


def build_conversations(replies: DataFrame, max_turns: int = 128) -> DataFrame:
    """Chain ``link_replies`` output into conversations where each turn replies to the previous one.

    A message's first reply continues its conversation. Each later reply starts a new one, whose
    ``replies_to_turn`` records the branch point, so every message is in exactly one conversation.
    Returns one row per ``part`` of up to ``max_turns`` turns: ``thread``, ``conversation_id``,
    ``part``, ``replies_to_turn``, ``n_turns``, ``n_quote_links``, ``quote_depth`` and ``messages``
    (turn, role, content).
    """
    replies = materialize(replies)
    chain_root = coalesce("opener", "message")
    position = zeroifnull("position")
    turn = struct("message.turn", "role", col("body").alias("content")).alias("turn")
    sorted_turns = sort_array(collect_list(struct("position", turn)))
    return (
        replies.join(_compute_chain_positions(replies), "message", "left")
        .withColumns({"opener": chain_root, "position": position})
        .groupBy("opener", expr(f"position div {max_turns}").alias("part"))
        .agg(
            min_by("parent.turn", "position").alias("replies_to_turn"),
            count("*").alias("n_turns"),
            count_if("by_quote").alias("n_quote_links"),
            F.max("quote_depth").alias("quote_depth"),
            sorted_turns.turn.alias("messages"),
        )
        .select("opener.thread", xxhash64("opener").alias("conversation_id"), "*")
        .drop("opener")
    )


def _parse_quote_levels(messages: DataFrame) -> DataFrame:
    """Parse ``text`` into ``blocks``: one (depth, text) per run of lines at the same quote depth."""

    def extract_prefix(line: Column) -> Column:
        stripped = ltrim(line, lit(_MARGIN_CHARS))
        return left(line, octet_length(line) - octet_length(stripped))

    def parse_line(line: Column, prefix: Column) -> Column:
        depth = length(prefix) - length(replace(prefix, lit(">")))
        text = when(prefix.contains(">"), substr(line, length(prefix) + 1)).otherwise(
            line
        )
        return struct(depth.alias("depth"), text.alias("text"))

    def is_content(line: Column, idx: Column) -> Column:
        next_line = get("lines", idx + 1)
        after_next = get("lines", idx + 2)
        next_depth = when(trim(next_line.text) == "", after_next.depth).otherwise(
            next_line.depth
        )
        return ~((zeroifnull(next_depth) > line.depth) & line.text.rlike(_ATTRIBUTION))

    def is_block_boundary(idx: Column) -> Column:
        return ~get("lines", idx).depth.eqNullSafe(get("lines", idx - 1).depth)

    def build_block(end: Column, idx: Column) -> Column:
        start = get("edges", idx)
        text = array_join(F.slice("lines", start + 1, end - start).text, "\n")
        return struct(get("lines", start).depth.alias("depth"), text.alias("text"))

    blocks = transform(F.slice("edges", 2, size("edges")), build_block)
    unix_text = replace(replace("text", lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))
    return (
        messages.withColumn("lines", split(unix_text, "\n"))
        .withColumn(
            "lines", zip_with("lines", transform("lines", extract_prefix), parse_line)
        )
        .withColumn("lines", F.filter("lines", is_content))
        .withColumn(
            "edges", F.filter(sequence(lit(0), size("lines")), is_block_boundary)
        )
        .select("message", "role", blocks.alias("blocks"))
    )


def _hash_sentences(block: Column) -> Column:
    """Return (depth, hash, length) per sentence in a block, using its lowercased letters and digits."""

    def normalize(sentence: Column) -> Column:
        # Remove spaces first so the expensive regex matches a few times per sentence, not per word.
        return regexp_replace(replace(sentence, lit(" ")), r"[^\p{L}\p{M}\p{N}]", "")

    def build_fingerprint(sentence: Column) -> Column:
        fields = xxhash64(sentence).alias("hash"), length(sentence).alias("length")
        return struct(block.depth.alias("depth"), *fields)

    sentences = transform(split(lower(block.text), _SENTENCE_BREAK), normalize)
    return transform(array_remove(sentences, ""), build_fingerprint)


def _find_quoted_parents(parsed: DataFrame) -> DataFrame:
    """Return (message, quoted) for messages whose quotes match an earlier message."""
    sentences = parsed.select("message", inline("sentences"))
    sentences = sentences.withColumn("passage", struct("message.thread", "hash"))
    originals = (
        sentences.filter("depth = 0")
        .groupBy("passage")
        .agg(F.min("message").alias("original"), count("*").alias("n_writings"))
    )
    ranking_key = struct(-col("depth"), "weight", "original")
    return (
        join_lookup(
            sentences.filter("depth > 0"), originals, ["passage"], "message", "inner"
        )
        .filter("original < message")
        .groupBy("message", "original", "depth")
        .agg(F.sum(expr("(1000L * length) div n_writings")).alias("weight"))
        .groupBy("message")
        .agg(F.max(ranking_key).original.alias("quoted"))
    )


def _find_previous_turns(parsed: DataFrame) -> DataFrame:
    """Return (slot, previous), mapping each (thread, turn) to the previous turn's first message.

    The lag is computed per bucket; a bucket's first turn uses the previous bucket's last turn.
    """
    turns = (
        parsed.groupBy("message.thread", "message.turn")
        .agg(F.min("message").alias("first"))
        .withColumn(
            "bucket", struct("thread", expr(f"turn div {_TURNS_PER_BUCKET} AS no"))
        )
    )
    thread_window = Window.partitionBy("bucket.thread").orderBy("bucket.no")
    previous_bucket_ends = (
        turns.groupBy("bucket")
        .agg(F.max("first").alias("last"))
        .select("bucket", lag("last").over(thread_window).alias("carried"))
    )
    previous_in_bucket = lag("first").over(Window.partitionBy("bucket").orderBy("turn"))
    return turns.join(previous_bucket_ends, "bucket").select(
        struct("thread", "turn").alias("slot"),
        coalesce(previous_in_bucket, "carried").alias("previous"),
    )


def _compute_chain_positions(replies: DataFrame) -> DataFrame:
    """Compute (message, opener, position) for all messages except chain roots, by pointer doubling.

    No two unresolved pointers in a chain target the same message, so the joins have no hot keys.
    """
    pointers = materialize(
        replies.filter("parent IS NOT NULL")
        .groupBy(col("parent").alias("opener"))
        .agg(F.min("message").alias("message"))
        .selectExpr("message", "opener", "1L AS position", "false AS settled")
    )
    while not pointers.filter("NOT settled").isEmpty():
        unresolved = pointers.filter("NOT settled").alias("here")
        targets = pointers.alias("next")
        doubled = unresolved.join(
            targets, expr("here.opener = next.message"), "left"
        ).select(
            "here.message",
            coalesce("next.opener", "here.opener"),
            col("here.position") + zeroifnull("next.position"),
            coalesce("next.settled", lit(True)),
        )
        pointers = materialize(pointers.filter("settled").union(doubled))
    return pointers.drop("settled")
