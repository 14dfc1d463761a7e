"""Token files: exact round trips, global positions and the tokenizer's own ids."""

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablekit.llm.token_files import WordEncoder, read_token_files, write_token_files
from tablekit.llm.vocabulary import shared_text, tokenizer_path
from tablekit.session import scratch_path
from tests.llm.test_bpe_stream import odd_texts

PATH = tokenizer_path("word_bpe_49k.json")


def test_words_encode_as_the_library_does():
    library, own = Tokenizer.from_file(PATH), WordEncoder(open(PATH, encoding="utf-8").read())
    texts = [*odd_texts(), "It's THE end.\nDon't 12,5!!'s", "İstanbul ΣΑΣ", "a\x00b", "<|startoftext|> x",
             "Çà œuvre ÿ ŒUVRE ß İı ſ ŉ", "don't DON'T l'été 'S 12é", "e\u0301 a×b÷c", "\x00", "a</w> </w>"]
    for text, made in zip(texts, own.encode(texts)):
        assert np.frombuffer(made, dtype="<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_round_trip_with_odd_rows(spark):
    rows = [(i * 7 % 50, f"word{i} and more", "x") for i in range(50)] + [(3, None, "y"), (3, "", "z"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string").repartition(5)
    folder = scratch_path(spark, "token-test")
    manifest = write_token_files(docs, folder, shared_text(spark, PATH), end_id=1)
    got = sorted(read_token_files(manifest, folder).collect(), key=lambda r: r.start)
    library = Tokenizer.from_file(PATH)
    expected = sorted(tuple(library.encode(t or "", add_special_tokens=False).ids) + (1,) for _, t, _ in rows)
    assert sorted(tuple(np.frombuffer(r.tokens, dtype="<u4").tolist()) for r in got) == expected
    assert [r.doc_id for r in got] == sorted((i for i, _, _ in rows), key=lambda i: (i is not None, i))
    at = 0
    for r in got:
        assert r.start == at
        at += r.n_tokens


def test_several_tasks_read_the_parts(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "repeat(concat('word', id, ' '), 50) AS text")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    folder = scratch_path(spark, "token-test")
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        manifest = write_token_files(docs, folder, shared_text(spark, PATH), end_id=1)
        assert manifest.count() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    tasks = read_token_files(manifest, folder).select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks > 1


def test_empty_table(spark):
    folder = scratch_path(spark, "token-test")
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(write_token_files(docs, folder, shared_text(spark, PATH), end_id=1), folder).count() == 0
