"""Tests for license detection and inheritance, using synthetic files."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from backhaul.frames import create_literal_df
from backhaul.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from backhaul.llm.licenses import UNRECOGNIZED, scan_licenses
from tests.helpers import to_multiset
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

APACHE_HEADER = """/*
 * Copyright 2020 Example Ltd. All rights reserved.
 *
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 */
int main() { return 0; }"""

GPL_HEADER = """# Gadget is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 2 of the License, or
# (at your option) any later version.
import os"""


def scan(spark, files: dict[str, str], **options) -> dict:
    rows = [(doc_id, *file) for doc_id, file in enumerate(files.items())]
    df = create_literal_df(spark, rows, "doc_id long, path string, text string")
    return {row.path: row for row in scan_licenses(df, **options).collect()}


def test_detects_notices_at_any_position_and_ignores_mentions(spark):
    cases = [
        *TEMPLATES,
        ("Apache-2.0", APACHE_HEADER),
        ("GPL-2.0", GPL_HEADER),
        ("MIT", generate_text(0, 50_000) + "\nReleased under the MIT License."),
        (
            "CC-BY-NC-4.0",
            f"{generate_text(1, 40)}. Licensed under CC BY-NC 4.0. {generate_text(2, 40)}",
        ),
        (RIGHTS_RESERVED, "(c) Example Ltd.\nAll rights reserved."),
        (None, "Mit.\nShe lost her driving license in the general confusion at MIT."),
        (None, "Licensed under the Frobnicate License."),
    ]
    results = scan(spark, {f"file{n}": text for n, (_, text) in enumerate(cases)})
    assert [
        (results[f"file{n}"].license, text) for n, (_, text) in enumerate(cases)
    ] == cases


def test_files_inherit_from_nearest_license_file(spark):
    tree = {
        "a/LICENSE": ("MIT License", "MIT", "license_file", "a/LICENSE"),
        "a/src/deep/x.c": ("", "MIT", "inherited", "a/LICENSE"),
        "a/src/own.c": (APACHE_HEADER, "Apache-2.0", "header", "a/src/own.c"),
        "a/src/license_check.py": ("", "MIT", "inherited", "a/LICENSE"),
        "a/lib/COPYING.txt": (
            GPL_HEADER,
            "GPL-2.0",
            "license_file",
            "a/lib/COPYING.txt",
        ),
        "a/lib//y.c": (None, "GPL-2.0", "inherited", "a/lib/COPYING.txt"),
        "a/library/z.c": ("", "MIT", "inherited", "a/LICENSE"),
        "a/odd/Licence.md": (
            "Ask us first.",
            UNRECOGNIZED,
            "license_file",
            "a/odd/Licence.md",
        ),
        "a/odd/w.c": ("", UNRECOGNIZED, "inherited", "a/odd/Licence.md"),
        "ab/x.c": ("", None, None, None),
    }
    results = scan(spark, {path: text for path, (text, *_) in tree.items()})
    assert {
        path: (row.license, row.origin, row.license_path)
        for path, row in results.items()
    } == {path: entry[1:] for path, entry in tree.items()}


def test_candidate_filters_preserve_all_brute_force_cosine_matches(spark):
    rng = random.Random(0)
    vocabulary = ["a", "bb", "ccc", "dddd", "eeeee", "ffffff"]
    templates = [(f"L{n}", " ".join(rng.choices(vocabulary, k=5))) for n in range(4)]
    texts = [
        " ".join(rng.choices([*vocabulary, "x", "y"], k=rng.randint(1, 9)))
        for _ in range(400)
    ]

    def compute_normalized_tfidf(text):
        weights = {
            term: (1 + math.log(n))
            * (1 + math.log(5 / (1 + sum(term in t for _, t in templates))))
            for term, n in Counter(text.split()).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    results = scan(
        spark, {text: text for text in texts}, templates=templates, threshold=0.7
    )
    for text in texts:
        text_vec, template_vecs = compute_normalized_tfidf(text), [
            compute_normalized_tfidf(template) for _, template in templates
        ]
        products = [
            [text_vec[term] * vec[term] for term in text_vec.keys() & vec]
            for vec in template_vecs
        ]
        max_similarity = max(
            (sum(terms) for terms in products if len(terms) > 1), default=0
        )
        assert results[text].similarity == (
            pytest.approx(max_similarity) if max_similarity >= 0.7 else None
        )


@pytest.mark.parametrize(
    "rows", [[*make_edge_case_rows(), (30, "MIT License"), (30, "")], []]
)
def test_returns_one_result_per_edge_case_row(spark, rows):
    files = documents(spark, rows).withColumn("path", F.when(F.col("doc_id") < 3, ""))
    expected = [(doc_id, "MIT" if doc_id == 30 else None) for doc_id, _ in rows]
    assert to_multiset(scan_licenses(files), "doc_id", "license") == to_multiset(
        expected
    )
