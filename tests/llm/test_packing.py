"""Packing: the tokenizer's own ids, gapless sequences and as few of them as plain best fit."""

import random

import numpy as np
from tokenizers import Tokenizer

from tablekit.llm.packing import pack, sweep, token_ids, token_pieces
from tablekit.llm.vocabulary import shared_text, tokenizer_path
from tests.llm.test_bpe_stream import odd_texts

PATH = tokenizer_path("byte_bpe_50k.json")


def test_ids_are_the_library_s():
    library = Tokenizer.from_file(PATH)
    vocabulary = open(PATH, encoding="utf-8").read()
    for text in [*odd_texts(), "a<|endoftext|> b", "<|endoftext|><|endoftext|>", "\x85\x1c ᠎​ x", " " * 1_100_000 + "a"]:
        assert token_ids(text, vocabulary).tolist() == library.encode(text, add_special_tokens=False).ids, text[:50]


def one_by_one(lengths, capacity):
    """Best fit, the longest first: the number of sequences."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= length]
        gap = min(fits) if fits else capacity
        if fits:
            gaps.remove(gap)
        gaps.append(gap - length)
    return len(gaps)


def test_sweep_needs_as_many_sequences_as_best_fit():
    rng = random.Random(3)
    for capacity in (1, 7, 50, 64):
        for most in (capacity, max(1, capacity // 5)):
            lengths = [rng.randint(1, most) for _ in range(300)]
            places = sweep({n: lengths.count(n) for n in set(lengths)}, capacity)
            assert sum(last - first + 1 for _, first, last, *_ in places) == 300
            last = max(start + (b - a) // each for _, a, b, each, start, _ in places)
            assert last + 1 == one_by_one(lengths, capacity)
    assert sweep({}, 10) == []


def without_gaps(rows, capacity):
    """Whether the pieces of every sequence follow each other from 0 within the capacity."""
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        if r.offset != ends.get(r.sequence_id, 0) or r.offset + r.length > capacity:
            return False
        ends[r.sequence_id] = r.offset + r.length
    return True


def test_documents_are_packed_whole(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(["amber", "birch", "7", "ÿ!"], k=rng.choice([1, 5, 40, 200]))), "x") for i in range(120)]
    rows += [(5, None, "a"), (5, "", "b"), (None, "no id", None), *[(900, "", "same")] * 70]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(5)
    pieces = token_pieces(docs, shared_text(spark, PATH), end_id=2, capacity=64)
    got = pack(pieces, 64).collect()
    library = Tokenizer.from_file(PATH)
    wanted = sorted(library.encode(t or "", add_special_tokens=False).ids + [2] for _, t, _ in rows)
    texts, own = [], []
    for r in sorted(got, key=lambda r: (r.doc_id is None, r.doc_id or 0, r.piece)):
        ids = np.frombuffer(r.tokens, dtype="<u4").tolist()
        assert len(ids) == r.length and (r.piece == 0 or r.length == 64)
        own += ids
        if ids[-1] == 2:
            texts.append(own)
            own = []
    assert sorted(texts) == wanted and without_gaps(got, 64)
    assert len({r.sequence_id for r in got}) == one_by_one([r.length for r in got], 64)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(token_pieces(docs, shared_text(spark, PATH), 2, 64), 64).count() == 0
