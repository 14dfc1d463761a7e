"""Periodic runs against a plain search over all periods."""

import random

from tablekit.llm.periodic_runs import analyse, periodic_runs, run_digests


def plain_runs(words):
    """All maximal stretches with a smallest period that they hold four times, of six words at least."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    rng = random.Random(11)
    texts = ["", " \n", "a", "x " * 5, "x\t" * 6, "a b " * 40 + "a", "é ü " * 3]
    for _ in range(400):
        words = []
        while len(words) < rng.choice([3, 20, 120]):
            unit = rng.choices("abc", k=rng.randint(1, 9))
            words += (unit * 12)[: rng.randint(1, 6 * len(unit))]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    return texts + texts[-3:]


def test_runs_equal_a_plain_search():
    texts = made_up_texts()
    for text, (n_words, runs, left) in zip(texts, analyse([t.encode() for t in texts]), strict=True):
        words = text.split()
        expected = plain_runs(words)
        assert n_words == len(words) and [tuple(r) for r in runs.tolist()] == expected, text
        assert left.decode() == collapsed(words, expected)


def test_odd_rows(spark):
    rows = [(1, None, "x"), (1, "", "y"), (None, "go home now " * 9, "z"), (2, "no\x00   runs", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {(r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in periodic_runs(docs).collect()}
    assert got == {(1, 0, (), ""), (None, 27, ((0, 27, 3),), "go home now"), (2, 3, (), "no\x00   runs")}
    best = run_digests(docs).where("doc_id IS NULL").first()
    assert (best.n_runs, best.start, best.length, best.period, best.exponent_milli) == (1, 0, 27, 3, 9000)
    assert run_digests(docs.limit(0)).count() == 0
