"""Pack documents into training sequences of a fixed number of tokens by best fit.

Best fit takes the longest documents first and puts each into the smallest gap that holds it.
Documents of one length are interchangeable, and so are gaps of one size.  The work therefore
runs in bulk:

1. Tasks encode their documents and cut only those that are longer than a sequence.
2. The pieces are range-sorted by length, which gives each its rank among those of its length.
3. A sweep matches lengths with the gaps that succeed them in size.  Equal pieces take equal gaps
   by rank, so no two claim the same place.  What remains of the gaps joins the other gaps, and
   the sweep goes on until every length is placed.  It deals with ranges of ranks: at most one
   row per length and gap size, however many documents there are.
4. Every piece looks up its place by length and rank.

The result is that of taking the pieces one by one.
"""

from __future__ import annotations

import json
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.batches import parts, use_small_batches
from tablekit.llm.bpe_stream import Encoder, MergeList, byte_alphabet
from tablekit.llm.stored import stored
from tablekit.llm.vocabulary import shared_text, tokenizer_path
from tablekit.operators.window import grouped_positions
from tablekit.session import read_table

# The piece pattern of the public byte-level vocabularies.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PLACES = "length int, first_rank long, last_rank long, in_sequence int, first_sequence long, offset long"


@lru_cache(maxsize=2)
def byte_level_encoding(file_text: str) -> tiktoken.Encoding:
    """The vocabulary of a byte-level tokenizer file, whose ids are in the order of its merges."""
    data = json.loads(file_text)
    alphabet = byte_alphabet()
    special = {t["content"]: t["id"] for t in data["added_tokens"]}
    ranks = {bytes(alphabet[c] for c in token): i for token, i in data["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)


def token_ids(text: str, file_text: str) -> np.ndarray:
    """The ids of a whole text as unsigned 32-bit integers; special tokens in it count as such."""
    try:
        return byte_level_encoding(file_text).encode_to_numpy(text, allowed_special="all").astype("<u4")
    except ValueError:
        # The pattern's engine gives up on about a million blanks in a row.
        return np.frombuffer(Encoder(MergeList(file_text)).encode([text])[0], dtype="<u4")


def _cut(batches: Iterator[pa.RecordBatch], vocabulary: Broadcast[str], end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    end = np.array([end_id], dtype="<u4")
    for batch in parts(batches):
        rows, numbers, starts, pieces = [], [], [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            ids = np.append(token_ids(text or "", vocabulary.value), end)
            cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)] if len(ids) > capacity else [0, len(ids)]
            for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
                rows.append(row)
                numbers.append(number)
                starts.append(a)
                pieces.append(ids[a:b].tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()),
             pa.array([len(p) // 4 for p in pieces], pa.int32()), pa.array(pieces, pa.binary())],
            ["id", "piece", "start", "length", "tokens"])


def token_pieces(docs: DataFrame, vocabulary: Broadcast[str], end_id: int, capacity: int,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The token ids of every text, followed by ``end_id``, in pieces of at most ``capacity``.

    One row per piece: the id, piece (from 0), start (the document's tokens before it), length and
    tokens (unsigned little-endian 32-bit integers).  Only texts with more tokens are cut, into
    pieces of ``capacity`` tokens after a first one that may be shorter.  NULL and empty texts
    have the end id alone.  Rows with a NULL or repeated id are documents of their own.
    """
    use_small_batches(docs.sparkSession)
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _cut(batches, vocabulary, end_id, capacity)

    id_type = source.schema["id"].dataType.simpleString()
    made = source.mapInArrow(cut, f"id {id_type}, piece int, start long, length int, tokens binary")
    return made.withColumnRenamed("id", id_column)


def sweep(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of every length, longest first, as rows of PLACES.

    The pieces of a length with ranks first_rank to last_rank lie in the sequences from
    first_sequence on, in_sequence of them in each, one behind the other from offset on.
    """
    places: list[tuple[int, int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # size: ranges of sequences (first, how many)
    sizes: list[int] = []
    opened = 0

    def add(size: int, first: int, many: int) -> None:
        if many and size:
            if size not in gaps:
                gaps[size] = []
                insort(sizes, size)
            gaps[size].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                many = -(-left // (capacity // length))
                add(capacity, opened, many)
                opened += many
                continue
            size = sizes[at]
            first, many = gaps[size].pop()
            if not gaps[size]:
                del gaps[size], sizes[at]
            each = min(size // length, left)
            used = min(many, left // each)
            places.append((length, rank, rank + used * each - 1, each, first, capacity - size))
            add(size - each * length, first, used)
            add(size, first + used, many - used)
            rank += used * each
            left -= used * each
    return places


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """pieces, which have an int column ``length`` from 1 to ``capacity``, with ``sequence_id`` and
    ``offset`` (the place in that sequence).  Sequences are filled from 0 without gaps.  Existing
    columns of these names are replaced.  Equal rows get places of their own; no rows give none."""
    own = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    ranked = grouped_positions(pieces.select(*own), ["length"], [c for c in own if c != "length"], "_rank")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    places = pieces.sparkSession.createDataFrame(sweep(counts, capacity), PLACES).withColumnRenamed("length", "_length").alias("place")
    rank = F.col("_rank") - 1
    number = rank - F.col("place.first_rank")
    inside = (F.col("length") == F.col("_length")) & rank.between(F.col("place.first_rank"), F.col("place.last_rank"))
    return ranked.join(places, inside).select(
        *own,
        (F.col("place.first_sequence") + F.floor(number / F.col("in_sequence"))).alias("sequence_id"),
        (F.col("place.offset") + number % F.col("in_sequence") * F.col("length")).alias("offset"),
    )


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None, capacity: int = 1024) -> DataFrame:
    """Pack all documents into sequences: where each piece lies, and a checksum of its tokens."""
    vocabulary = shared_text(spark, tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    pieces = token_pieces(read_table(spark, sf_dir, "documents"), vocabulary, end_id=2, capacity=capacity)
    digests = pieces.select("doc_id", "piece", "start", F.col("length").cast("int"), F.crc32("tokens").alias("ids_crc32"))
    packed = pack(stored(digests, "token-pieces"), capacity)
    return packed.select("doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32", "sequence_id", "offset")
