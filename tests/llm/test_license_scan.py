"""Licence phrases against a plain search, and licence expressions."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tablekit.llm.license_scan import PHRASES, licenses, parse_expression, scan


@pytest.mark.parametrize("text, names, permissive", [
    ("MIT", {"mit"}, True),
    ("MIT OR GPL-2.0", {"mit", "gpl-2.0"}, True),
    ("GPL-2.0 OR Apache-2.0 AND ISC", {"gpl-2.0", "apache-2.0", "isc"}, True),
    ("GPL-2.0 OR Apache-2.0 AND LGPL-2.1", {"gpl-2.0", "apache-2.0", "lgpl-2.1"}, False),
    ("(MIT OR Apache-2.0) AND GPL-2.0", {"mit", "apache-2.0", "gpl-2.0"}, False),
    ("GPL-2.0 WITH Classpath-exception-2.0 AND MIT", {"gpl-2.0 with classpath-exception-2.0", "mit"}, False),
    ("Apache-2.0 WITH LLVM-exception", {"apache-2.0 with llvm-exception"}, True),
    ("(MIT OR ISC", {"mit", "isc"}, True),
    ("MIT this file", {"mit"}, True),
    ("MIT OR", {"mit"}, True),
    ("MIT AND (", {"mit"}, True),
    (") MIT", set(), False),
    ("", set(), False),
])
def test_expressions(text, names, permissive):
    assert parse_expression(text) == (names, permissive)


def test_expressions_equal_a_list_of_all_choices():
    rng = random.Random(4)

    def made(depth):
        """(text, its choices as sets of licences)"""
        if depth == 0 or rng.random() < 0.2:
            name = rng.choice(["mit", "isc", "gpl-2.0", "mpl-2.0"])
            return name, [{name}]
        (a, left), (b, right), operator = made(depth - 1), made(depth - 1), rng.choice(["or", "and"])
        return f"({a}) {operator} ({b})", left + right if operator == "or" else [x | y for x in left for y in right]

    for _ in range(300):
        text, choices = made(4)
        assert parse_expression(text) == (set().union(*choices), any(c <= {"mit", "isc"} for c in choices)), text


def test_long_texts_take_time_in_proportion():
    found = scan("cc by nc " * 120_000)
    assert found["places"] == list(range(0, 360_000, 3))
    pairs = " AND ".join(f"(a{i} OR b{i})" for i in range(40))
    assert len(scan(f"SPDX-License-Identifier: {pairs}")["labels"]) == 80
    assert scan("SPDX-License-Identifier: " + " OR ".join(["MIT"] * 100_000))["labels"] == ["mit"]


def test_phrases_equal_a_plain_search():
    rng = random.Random(9)
    parts = ["under", "the", "MIT", "License", "license,", "apache", "version", "2", "2.0", "cc", "CC-BY", "by", "nc", "é", "-", "x", "_"]
    for _ in range(2000):
        text = "".join(rng.choice([" ", "\n", "", "/"]) + rng.choice(parts) for _ in range(rng.randrange(30)))
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate({i: i + 32 for i in range(65, 91)}))
        starts = sorted(i for p in PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split())
        found = scan(text)
        assert (found["n_words"], found["places"]) == (len(words), starts), text


def test_tags_and_odd_rows(spark):
    tag = "// SPDX-License-Identifier: GPL-2.0 OR MIT\nint x;"
    docs = spark.createDataFrame([(1, tag), (2, None), (3, "")], "id long, text string")
    rows = {r.id: r.f for r in docs.select("id", licenses(F.col("text")).alias("f")).collect()}
    assert rows[1].labels == ["gpl-2.0", "mit"] and rows[1].permissive and rows[1].score == 1
    assert rows[2] == rows[3] and rows[2].labels == [] and rows[2].n_words == 0
