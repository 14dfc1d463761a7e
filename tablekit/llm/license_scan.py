"""Find licences that texts name: identifier tags with licence expressions, and notice phrases.

One Aho-Corasick automaton looks for all phrases at once in the words of a text.  Where it
meets an identifier tag, the expression behind the tag ("MIT OR (Apache-2.0 AND BSD-3-Clause)")
is read with a shunting-yard parser and reduced to the licences it names and to whether one of
the choices it leaves is made of permissive licences only.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.session import read_table

# Words that name a licence wherever they stand in a row.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Notices with other words for these and further licences.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license": "apache-2",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "licensed under cc by": "cc-by",
    "all rights reserved": "proprietary",
}
TAG = "spdx license identifier"
EXPRESSION = re.compile(r"SPDX-License-Identifier\s*:\s*([A-Za-z0-9.+() \t:-]+)", re.IGNORECASE)
TOKEN = re.compile(r"\(|\)|[A-Za-z0-9.+:-]+")
BINDS = {"or": 1, "and": 2, "with": 3}
PERMISSIVE = ("mit", "apache", "bsd", "isc", "cc0", "cc-by-4", "unlicense", "zlib", "0bsd")

# ASCII letters (lower-cased), digits and everything beyond ASCII make words.
_WORDS = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def parse_expression(text: str) -> tuple[set[str], bool]:
    """The licences that an expression names, and whether one of the choices it leaves is made of
    permissive licences only.

    ``with`` binds an exception to its licence and binds most, then ``and``, then ``or``.
    Reading stops at the first word that can't continue the expression, so trailing prose is
    harmless; a missing closing parenthesis is supplied.  Nothing readable names nothing.  The
    choices are never listed: (a or b) and (c or d) and so on leaves twice as many with each pair.
    """
    values: list[tuple[set[str], bool]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, (right, right_free), (left, left_free) = waiting.pop(), values.pop(), values.pop()
        if operator == "with":
            exception = " or ".join(sorted(right))
            values.append(({f"{name} with {exception}" for name in left}, left_free))
            return
        more, less = (left, right) if len(left) > len(right) else (right, left)
        more.update(less)
        values.append((more, (left_free or right_free) if operator == "or" else (left_free and right_free)))

    operand_next = True
    for token in TOKEN.findall(text.lower()):
        if token == "(" and operand_next:
            waiting.append(token)
        elif token == ")" and not operand_next and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif token in BINDS and not operand_next:
            while waiting and BINDS.get(waiting[-1], 0) >= BINDS[token]:
                apply()
            waiting.append(token)
            operand_next = True
        elif token not in BINDS and token not in "()" and operand_next:
            values.append(({token}, token.startswith(PERMISSIVE)))
            operand_next = False
        else:
            break
    if operand_next:  # an operator or parenthesis without anything behind it
        while waiting and operand_next:
            operand_next = waiting.pop() == "("
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            apply()
    return values[-1] if values else (set(), False)


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    made = ahocorasick.Automaton()
    for phrase in {**PHRASES, **NOTICES, TAG: ""}:
        made.add_word(f" {phrase} ", phrase)
    made.make_automaton()
    return made


def scan(text: str) -> dict:
    """Everything found in one text; see ``licenses`` for the fields."""
    words = text.encode("utf-8", "replace").translate(_WORDS).split()
    flat = f" {b' '.join(words).decode('utf-8', 'replace')} "
    places, base, other, tagged = [], set(), set(), False
    at = word = 0  # the blank before a word, and the word's number
    for end, phrase in _automaton().iter(flat):
        if phrase in PHRASES:
            start = end - len(phrase) - 1
            word += flat.count(" ", at, start) - flat.count(" ", start, at)
            at = start
            places.append(word)
            base.add(PHRASES[phrase])
        elif phrase == TAG:
            tagged = True
        else:
            other.add(NOTICES[phrase])
    expressions = [e for e in map(parse_expression, EXPRESSION.findall(text) if tagged else []) if e[0]]
    named = set().union(*(names for names, _ in expressions))
    permissive = any(free for _, free in expressions) if expressions else None
    # A machine-readable tag is certain; a phrase that names the licence nearly so; other notices less.
    score = 1.0 if named else 0.9 if base else 0.6 if other else 0.0
    return {
        "n_words": len(words), "places": sorted(places), "base_labels": sorted(base),
        "labels": sorted(base | other | named), "permissive": permissive, "score": score,
    }


FOUND = "n_words long, places array<long>, base_labels array<string>, labels array<string>, permissive boolean, score double"


def licenses(text: Column) -> Column:
    """Licences named in a whole text, as a struct: ``n_words``; ``places``, the word positions
    (from 0) at which the plain phrases begin; ``base_labels``, their licences; ``labels``, those
    and the ones from notices and tags; ``permissive``, whether tags leave a choice of permissive
    licences only (NULL without a tag); ``score``, how certain the finding is, from 0 to 1.
    NULL counts as the empty text, which names nothing."""

    @F.arrow_udf(FOUND)
    def find(column: pa.Array) -> pa.Array:
        kind = pa.struct([("n_words", pa.int64()), ("places", pa.list_(pa.int64())), ("base_labels", pa.list_(pa.string())),
                          ("labels", pa.list_(pa.string())), ("permissive", pa.bool_()), ("score", pa.float64())])
        return pa.array([scan(column[i].as_py() or "") for i in range(len(column))], kind)

    return find(text)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences named in every document."""
    found = read_table(spark, sf_dir, "documents").select("doc_id", licenses(F.col("text")).alias("found"))
    return found.select(
        "doc_id", "found.n_words", F.size("found.places").cast("long").alias("n_base"),
        F.get("found.places", F.lit(0)).alias("first_word"), F.get("found.places", F.size("found.places") - 1).alias("last_word"),
        F.array_join("found.base_labels", ",").alias("base_labels"), F.array_join("found.labels", ",").alias("labels"), "found.score",
    )
