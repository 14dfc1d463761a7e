"""From raw documents to tokens: the stages of a training corpus.

Every stage takes the documents that the one before it kept.  Between stages they are written
as Parquet, so a lost executor or a stopped run never repeats a finished stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.bpe_stream import encode_texts
from tablekit.llm.decontaminate import without_leaks
from tablekit.llm.language_id import language_of, train
from tablekit.llm.line_dedup import drop_repeated_lines
from tablekit.llm.ngram_join import one_per_class
from tablekit.llm.stored import stored
from tablekit.llm.vocabulary import shared_text, tokenizer_path
from tablekit.session import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages of the collection; their ``lang`` is the one found in the text."""
    found = docs.withColumn("found", language_of(F.col("text"), train(docs)))
    return found.where("NOT found.rejected").withColumn("lang", F.col("found.lang")).select(docs.columns)


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them share; ``n_chars`` follows the text."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of copies and near copies."""
    return one_per_class(docs)


def unseen_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    vocabulary = shared_text(spark, tokenizer_path("byte_bpe_50k.json"))
    return encode_texts(docs, vocabulary, decoded_column="text").withColumn("n_tokens", F.size("tokens").cast("long"))


STAGES = [
    ("known language", known_language),
    ("distinct lines", distinct_lines),
    ("distinct texts", distinct_texts),
    ("unseen benchmark", unseen_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
