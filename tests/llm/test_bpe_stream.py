"""Byte-pair encoding against the tokenizers library, and the streams against whole pieces."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablekit.llm.bpe_stream import Decoder, Encoder, MergeList, PieceEncoder, decoded_text, encode_texts
from tablekit.llm.vocabulary import shared_text, tokenizer_path

PATH = tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def merges():
    return MergeList(open(PATH, encoding="utf-8").read())


def odd_texts():
    """Made-up texts with blanks, signs and scripts in any order."""
    rng = random.Random(5)
    parts = ["a", "the", " ", "  ", "\n", "\t", "\x1c", "　", "é", "é", "日本", "😀", "'s", "'", "!!", "12", "½", "x" * 30, "<|endoftext|>", "ing"]
    return ["", " ", "   ", "\n \n", "<|endoftext|>", *("".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(800))]


def test_equals_the_library(merges):
    library, own = Tokenizer.from_file(PATH), Encoder(merges)
    texts = [*odd_texts(), "ab" * 3000, "-=" * 700 + " end"]
    for text, made in zip(texts, own.encode(texts)):
        ids = library.encode(text, add_special_tokens=False).ids
        assert [int.from_bytes(x, "little") for x in zip(*[iter(made)] * 4)] == ids, text
        decoder = Decoder(merges)
        assert "".join([*(decoder.push([i]) for i in ids), decoder.finish()]) == library.decode(ids, skip_special_tokens=False)


def test_unfinished_characters_decode_as_the_library_does(merges):
    library = Tokenizer.from_file(PATH)
    ids = library.encode("a😀日", add_special_tokens=False).ids
    for some in (ids[:-1], ids[1:], ids[2:3], ids[::-1]):
        decoder = Decoder(merges)
        assert decoder.push(some) + decoder.finish() == library.decode(some, skip_special_tokens=False)


def test_long_pieces_stream_in_bounded_memory(merges):
    rng = random.Random(3)
    data = "".join(rng.choices(["th", "e", "ing", "tion", "s", "aa", "q"], k=8000)).encode()
    stream, ids, held = PieceEncoder(merges), [], 0
    for at in range(0, len(data), 1000):
        ids += stream.push(data[at : at + 1000])
        held = max(held, len(stream.data))
    assert held < 2 * merges.lookahead
    assert b"".join(merges.bytes_of[i] for i in ids) == data[: len(data) - len(stream.data)]
    assert ids + stream.finish() == Tokenizer.from_file(PATH).encode(data.decode(), add_special_tokens=False).ids


def test_tables_with_odd_rows(spark):
    vocabulary = shared_text(spark, PATH)
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "y"), (None, "hello hello", None)], "doc_id long, text string, tokens string")
    rows = encode_texts(docs, vocabulary).withColumn("back", decoded_text(F.col("tokens"), vocabulary)).collect()
    assert sorted((r.doc_id or 0, len(r.tokens), r.back) for r in rows) == [(0, 2, "hello hello"), (1, 0, ""), (1, 0, "")]
    same = encode_texts(docs, vocabulary, decoded_column="text")
    assert same.columns == ["doc_id", "tokens", "text"]
    assert sorted((r.doc_id or 0, len(r.tokens), r.text) for r in same.collect()) == [(0, 2, "hello hello"), (1, 0, ""), (1, 0, "")]
    assert encode_texts(docs.limit(0), vocabulary).count() == 0
