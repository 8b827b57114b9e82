"""Helpers for building small test corpora. All texts are synthetic."""

import random

from barcast.llm.tables import TABLES
from tests.samples import make_dataframe

SYLLABLES = ["ka", "lo", "mi", "nü", "pre", "sé", "ta", "vo", "wen", "zi", "or", "añ"]
# Column names that the operators use internally and that may collide with input columns.
INTERNAL_COLUMNS = [
    "row",
    "key",
    "score",
    "rate",
    "size",
    "draw",
    "found",
    "folder",
    "_salt",
    "a.b",
]


def random_text(seed, n_words):
    """Return random words of 2-4 syllables, varied enough to avoid accidental phrase overlap."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def text(seed, n_words):
    return " ".join(random_text(seed, n_words))


def make_documents(spark, texts, ids=None, sources=None):
    ids, sources = ids or range(len(texts)), sources or ["web"] * len(texts)
    rows = [
        (i, t, None, s, t and len(t) or None) for i, t, s in zip(ids, texts, sources)
    ]
    return make_dataframe(spark, rows, TABLES["documents"])


def with_colliding_columns(df, *extra_cols):
    """Add a column with the value "mine" for each name in INTERNAL_COLUMNS and ``extra_cols``."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*INTERNAL_COLUMNS, *extra_cols))
    )


def assert_colliding_columns_preserved(rows):
    assert rows and all(
        row[name] == "mine" for row in rows for name in INTERNAL_COLUMNS
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
