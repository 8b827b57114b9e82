"""Tests for license scanning. All files and copyright holders are fictional."""

import math
import random
import re
from collections import Counter

import pytest

from barcast.llm.license_texts import PROPRIETARY, TEMPLATES, LICENSE_TEXTS
from barcast.llm.licenses import UNRECOGNIZED, scan_licenses
from tests.llm.samples import (
    assert_colliding_columns_preserved,
    get_executed_plan,
    text,
    with_colliding_columns,
)
from tests.samples import make_dataframe, collect_records

FILES_SCHEMA = "path string, text string"


def term_counts(passage):
    words = re.findall(r"[^\W_]+", passage.lower())
    return Counter([*words, *zip(words, words[1:])])


def brute_force_max_cosine(passage):
    """Return the maximum TF-IDF cosine similarity between ``passage`` and any license template."""
    doc_freq = Counter(
        term for _, template in TEMPLATES for term in term_counts(template)
    )

    def compute_tfidf(passage):
        weights = {
            term: (1 + math.log(count))
            * (1 + math.log((1 + len(TEMPLATES)) / (1 + doc_freq[term])))
            for term, count in term_counts(passage).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    query = compute_tfidf(passage)
    template_vecs = (compute_tfidf(template) for _, template in TEMPLATES)
    return max(
        sum(query[term] * vec.get(term, 0) for term in query) for vec in template_vecs
    )


def test_cosine_similarities_match_brute_force(spark):
    rng = random.Random(0)
    samples = (
        [word for word in body.split() if rng.random() < 0.8]
        for body in LICENSE_TEXTS.values()
    )
    passages = [
        re.sub("[.;]", "", " ".join(words)) + " made-up license" for words in samples
    ]
    files_df = make_dataframe(
        spark,
        [(f"{i}.txt", passage) for i, passage in enumerate(passages)],
        FILES_SCHEMA,
    )
    for row in collect_records(scan_licenses(files_df, min_cosine=0)):
        assert row["cosine"] == pytest.approx(
            brute_force_max_cosine(row["text"]), abs=1e-6
        )


def test_detects_license_notices_and_ignores_incidental_mentions(spark):
    def format_as_header(license_text):
        lines = (
            f"Copyright 2020 Example Ltd. All rights reserved.\n\n{license_text}".split(
                "\n"
            )
        )
        return "".join(f" * {line}\n" for line in lines) + "\nint main() {}"

    expected = {
        format_as_header(body): spdx for spdx, body in LICENSE_TEXTS.items()
    } | {
        "# SPDX-License-Identifier: LGPL-2.1\nimport os": "LGPL-2.1",
        "Copyright (c) 2019 Kim Example. Released under the MIT licence.": "MIT",
        f"{text(0, 90)}\nLicensed under CC BY-NC 4.0.\n{text(1, 90)}": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "© 2021 Example Ltd. All Rights Reserved.": PROPRIETARY,
        "They needed permission to renew a driving license under the new rules.": None,
        "The license was lost.": None,
    }
    scanned_df = scan_licenses(
        make_dataframe(spark, [("a.c", notice) for notice in expected], FILES_SCHEMA)
    )
    assert dict(scanned_df.select("text", "license").collect()) == expected
    assert "Python" not in get_executed_plan(scanned_df)


def test_files_inherit_license_from_nearest_directory(spark, either_join):
    tree = {
        "LICENSE": (LICENSE_TEXTS["MIT"], "MIT", "LICENSE"),
        "a/b/c/deep.py": ("pass", "MIT", "LICENSE"),
        "a/own.py": ("SPDX-License-Identifier: ISC", "ISC", "a/own.py"),
        "lib/COPYING.md": (
            "GNU GENERAL PUBLIC LICENSE\nVersion 3",
            "GPL-3.0",
            "lib/COPYING.md",
        ),
        "/lib//x/y.py": (None, "GPL-3.0", "lib/COPYING.md"),
        "library/z.py": ("", "MIT", "LICENSE"),
        "lib/odd/licence.txt": ("Ask us first.", UNRECOGNIZED, "lib/odd/licence.txt"),
        "lib/odd/w.py": ("pass", UNRECOGNIZED, "lib/odd/licence.txt"),
        "dual/LICENSE-ISC": (LICENSE_TEXTS["ISC"], "ISC", "dual/LICENSE-ISC"),
        "dual/LICENSE-MPL": (LICENSE_TEXTS["MPL-2.0"], "MPL-2.0", "dual/LICENSE-MPL"),
        "dual/v.py": ("pass", "ISC", "dual/LICENSE-ISC"),
    }
    rows = collect_records(
        scan_licenses(
            make_dataframe(
                spark, [(path, tree[path][0]) for path in tree], FILES_SCHEMA
            )
        )
    )
    assert {
        row["path"]: (row["text"], row["license"], row["declared_in"]) for row in rows
    } == tree
    assert Counter(row["origin"] for row in rows) == Counter(
        license_file=5, inherited=5, notice=1
    )


def test_edge_case_rows(spark):
    notice_at_end = (
        f"{text(0, 150_000)}\nLicensed under the Apache License, Version 2.0."
    )
    rows = [
        (None, None),
        (None, "MIT License"),
        ("", ""),
        ("a/LICENSE", None),
        *[("b", notice_at_end)] * 2,
    ]
    files_df = with_colliding_columns(
        make_dataframe(spark, rows, FILES_SCHEMA), "license", "content", "match"
    )
    rows = collect_records(scan_licenses(files_df), "path", "text")
    licenses = [row["license"] for row in rows]
    assert licenses == [None, "MIT", None, UNRECOGNIZED, "Apache-2.0", "Apache-2.0"]
    assert_colliding_columns_preserved(rows)


def test_empty_table(spark):
    assert scan_licenses(make_dataframe(spark, [], FILES_SCHEMA)).collect() == []
