"""Language identification by the nearest of several centroids per language.

A text is a vector of character n-gram frequencies (one to four bytes of the lower-cased
text, hashed to a fixed number of dimensions), weighted by inverse document frequency and
scaled to length one.  Each language is described by several centroids, found by clustering
its examples, since texts of one language come in several kinds.  The closest centroid by
cosine decides; a text that is much farther from it than examples of similar length are is
rejected as belonging to none of the languages.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import words
from tablekit.llm.batches import parts, use_small_batches
from tablekit.llm.sampling import hash_fraction
from tablekit.session import read_table

DIMENSIONS = 4096
UNKNOWN = "und"
# Each text takes a row of DIMENSIONS counts, however short it is.
COUNTED_TOGETHER = 256
# The cosine grows with the length of a text, so what is usual is measured at these numbers of n-grams.
LENGTHS = (40, 80, 160, 320, 640, 1280, 2560, 5120)
# A text is rejected below this share of what all but a twentieth of the examples reach at its length.
LEAST_SHARE = 0.6

# Digits, punctuation and control characters count as blanks.
_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[:128] = [b if chr(b).isalpha() else 32 for b in range(128)]


def ngram_counts(texts: Sequence[bytes]) -> np.ndarray:
    """How often each text has the n-grams of each dimension."""
    data = _LETTERS[np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)]
    data = np.concatenate([np.array([32], dtype=np.uint32), data])
    keep = np.ones(len(data), dtype=bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    owner = np.concatenate([[0], owner])[keep]
    data = data[keep]
    out = np.zeros(len(texts) * DIMENSIONS, dtype=np.float32)
    gram = np.zeros(len(data), dtype=np.uint32)
    for n in range(4):
        gram = gram[: len(data) - n] * np.uint32(257) + data[n:] if n else data.copy()
        place = ((gram + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(20)
        out += np.bincount(owner[n:] * DIMENSIONS + place, minlength=len(out))[: len(out)]
    return out.reshape(len(texts), DIMENSIONS)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-9)


def _cluster(x: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of unit vectors, started from far-apart rows."""
    centres = _unit(x.mean(axis=0, keepdims=True))
    while len(centres) < min(k, len(x)):
        centres = np.vstack([centres, x[(x @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        own = (x @ centres.T).argmax(axis=1)
        centres = np.array([_unit(x[own == c].mean(axis=0)) if (own == c).any() else centres[c] for c in range(len(centres))])
    return centres


def _shortened(counts: np.ndarray, length: int, rng: np.random.Generator) -> np.ndarray:
    """Counts like those of texts of at most ``length`` n-grams, drawn from the given ones."""
    share = np.minimum(1, length / np.maximum(counts.sum(axis=1), 1))
    row, column = np.nonzero(counts)
    out = np.zeros_like(counts)
    out[row, column] = rng.binomial(counts[row, column].astype(np.int64), share[row])
    return out


@dataclass(frozen=True)
class LanguageModel:
    """Centroids with their languages, weights of the dimensions, and for every centroid the
    cosines below which a text is rejected (``limits``), by its number of different n-grams
    (``sizes``).  Between these the limit is interpolated."""

    languages: list[str]
    weights: np.ndarray
    centroids: np.ndarray
    sizes: np.ndarray
    limits: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, languages: Sequence[str], clusters: int = 4) -> LanguageModel:
        """Learn from n-gram counts of labelled texts."""
        weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
        x = _unit(np.sqrt(counts) * weights)
        names, centroids, sizes, limits = [], [np.zeros((0, DIMENSIONS), dtype=np.float32)], [], []
        labels = np.array(languages, dtype=object)
        rng = np.random.default_rng(0)
        for name in sorted(set(languages)):
            centres = _cluster(x[labels == name], clusters)
            usual = [(0.0, 0.0)]
            for length in LENGTHS:
                short = _shortened(counts[labels == name], length, rng)
                near = (_unit(np.sqrt(short) * weights) @ centres.T).max(axis=1)
                usual.append((np.median((short > 0).sum(axis=1)), np.quantile(near, 0.05)))
            names += [name] * len(centres)
            centroids.append(centres)
            sizes += [[size for size, _ in usual]] * len(centres)
            limits += [[LEAST_SHARE * cosine for _, cosine in usual]] * len(centres)
        return cls(names, weights, np.vstack(centroids).astype(np.float32), np.array(sizes), np.array(limits))

    def predict(self, counts: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """(language, cosine from 0 to 1, rejected) of every row of counts."""
        if not self.languages:
            return [UNKNOWN] * len(counts), np.zeros(len(counts)), np.ones(len(counts), dtype=bool)
        near = _unit(np.sqrt(counts) * self.weights) @ self.centroids.T
        best = near.argmax(axis=1)
        score = near[np.arange(len(best)), best]
        limit = np.array([np.interp(n, self.sizes[b], self.limits[b]) for n, b in zip((counts > 0).sum(axis=1), best, strict=True)])
        return [self.languages[b] for b in best], np.clip(score, 0, 1).astype(float), score < limit


def _sampled_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in parts(batches):
        for at, texts in words.slices(batch.column("text").to_pylist(), COUNTED_TOGETHER):
            vectors = [v.tobytes() for v in ngram_counts(texts)]
            yield pa.RecordBatch.from_arrays([batch.column("lang").slice(at, len(texts)), pa.array(vectors, pa.binary())], ["lang", "counts"])


def train(docs: DataFrame, text_column: str = "text", label_column: str = "lang",
          examples: int = 2400, clusters: int = 4) -> LanguageModel:
    """Learn from a sample of the labelled docs.

    ``examples`` bounds the sample: languages get equal shares of it, or all of their texts
    if they have fewer.  Texts are chosen by a hash of the text, so the model is the same in
    every run.  Rows with a NULL label or without a letter teach nothing; without labelled
    rows the model rejects every text.
    """
    use_small_batches(docs.sparkSession)
    labelled = docs.select(F.col(text_column).alias("text"), F.col(label_column).alias("lang")).where("lang IS NOT NULL AND text IS NOT NULL")
    # One row per language.
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    shares = [(name, examples / len(sizes) / n) for name, n in sizes.items()]
    share = docs.sparkSession.createDataFrame(shares, "lang string, share double")
    # Copies share a hash, so each text counts once.
    sample = labelled.where(F.col("text").rlike(r"\p{L}")).join(F.broadcast(share), "lang").where(hash_fraction("text") < F.col("share"))
    rows = sample.select("text", "lang").distinct().mapInArrow(_sampled_counts, "lang string, counts binary").limit(2 * examples).collect()
    rows.sort()
    counts = np.array([np.frombuffer(r.counts, dtype=np.float32) for r in rows]).reshape(-1, DIMENSIONS)
    return LanguageModel.fit(counts, [r.lang for r in rows], clusters)


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct ``lang``, ``score`` (0 to 1) and ``rejected`` for every text.  A NULL text and
    one without a letter are ``und`` with score 0 and rejected."""

    @F.arrow_udf("lang string, score double, rejected boolean")
    def nearest(column: pa.Array) -> pa.Array:
        names, scores, rejected = [], [np.zeros(0)], [np.zeros(0, dtype=bool)]
        for _, texts in words.slices(column.to_pylist(), COUNTED_TOGETHER):
            n, s, r = model.predict(ngram_counts(texts))
            names += n
            scores.append(s)
            rejected.append(r)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate(scores)), pa.array(np.concatenate(rejected))],
            ["lang", "score", "rejected"])

    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(has_letter, nearest(text)).otherwise(none)


def held_out(id_column: str) -> Column:
    """A fixed quarter of the ids, kept from training to measure accuracy."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, sf_dir, "documents")
    model = train(docs.where(~held_out("doc_id")))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), language_of(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), F.col("found.rejected").alias("rejected")
    )
