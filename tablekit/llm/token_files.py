"""Token ids in flat binary files that training jobs can map into memory.

A set of token files consists of parts in ascending order of ids.  Part ``<name>`` has

* ``<name>.tokens``: the token ids of its documents, one after another, as unsigned
  little-endian integers of 2 or 4 bytes;
* ``<name>.offsets``: 64-bit integers, the position in the part of every document's first
  token and last the number of all tokens.

A small manifest table lists the parts that belong to the set, with the number of tokens
before each part, a prefix sum over the parts.  Files that a lost task left behind are in no
manifest.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablekit.llm.batches import parts, use_small_batches
from tablekit.llm.bpe_stream import byte_alphabet
from tablekit.llm.stored import stored
from tablekit.llm.vocabulary import shared_text, tokenizer_path
from tablekit.session import read_table, scratch_path

REMEMBERED = 600_000
# Words of printable ASCII signs and Latin letters, which are lower-cased letter by letter.
LATIN = re.compile(r"[!-~À-ÖØ-öø-įı-ſ]+")
# How the word tokenizer cuts such a word: endings after an apostrophe, letters, single digits, signs.
PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ſ]+|[0-9]|[^a-zß-öø-ſ0-9]+")


class PartEncoder:
    """The merges of a tokenizer that marks the end of each part of a word, as byte pairs.

    The mark is written as a zero byte, so that any number of parts can be encoded as one text: a
    zero byte ends each part, and a token with the mark ends its ids."""

    def __init__(self, file_text: str):
        model = json.loads(file_text)["model"]
        alphabet, mark = byte_alphabet(), model["end_of_word_suffix"]
        special = {t["content"] for t in json.loads(file_text)["added_tokens"]}
        ranks = {}
        self.is_end = np.zeros(max(model["vocab"].values()) + 1, dtype=bool)
        for token, i in model["vocab"].items():
            if token not in special:
                ends = token.endswith(mark)
                self.is_end[i] = ends
                ranks[bytes(alphabet[c] for c in token.removesuffix(mark)) + b"\0" * ends] = i
        self.encoding = tiktoken.Encoding("parts", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def encode(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts, one after another, and where those of each part end."""
        ids = self.encoding.encode_to_numpy("".join(f"{part}\0" for part in parts))
        return ids, np.flatnonzero(self.is_end[ids]) + 1


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases, drops white space and joins nothing
    across it.  Words between blanks are encoded once and remembered, and a text's ids are
    gathered from those of its words."""

    def __init__(self, file_text: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_str(file_text)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.special = tuple(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.parts = PartEncoder(file_text)
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[bytes, int] = {}
        # The ids of all remembered words, one after another, and where those of each word end.
        self.ids = np.empty(0, dtype="<u4")
        self.ends = np.zeros(1, dtype=np.int64)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers."""
        whole = {i: self._whole(t) for i, t in enumerate(texts) if any(s in t for s in self.special)}
        coded = [b"" if i in whole else t.encode("utf-8") for i, t in enumerate(texts)]
        data = np.frombuffer(b" ".join(coded) + b" ", dtype=np.uint8)
        inside = (data != 0x20) & (data != 0x0A)
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        bounds = np.concatenate([[0], np.cumsum(ends - starts)])
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data[inside])]).dictionary_encode()
        number = self._numbers(words.dictionary.to_pylist())[words.indices.to_numpy(zero_copy_only=False)]
        first, lengths = self.ends[number], self.ends[number + 1] - self.ends[number]
        before = np.concatenate([[0], np.cumsum(lengths)])
        made = self.ids[np.arange(before[-1]) + np.repeat(first - before[:-1], lengths)]
        cuts = before[np.searchsorted(starts, np.cumsum([0, *(len(c) + 1 for c in coded)]))]
        return [whole[i] if i in whole else made[a:b].tobytes() for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _numbers(self, words: list[bytes]) -> np.ndarray:
        """The number of each of these different words, which are encoded where they are new."""
        if len(self.numbers) + len(words) > REMEMBERED:
            self._forget()
        known = list(map(self.numbers.get, words))
        new = [w for w, number in zip(words, known) if number is None]
        if not new:
            return np.array(known, dtype=np.int64)
        latin, others, cut = [], [], []
        for word in new:
            text = word.decode("utf-8")
            if LATIN.fullmatch(text):
                latin.append(word)
                cut.append(PARTS.findall(text.lower()))
            else:
                others.append(word)
        ids, ends = self.parts.encode([part for parts in cut for part in parts])
        self._remember(latin, ids, ends[np.cumsum([len(parts) for parts in cut], dtype=np.int64) - 1])
        made = [e.ids for e in self.tokenizer.encode_batch_fast([w.decode("utf-8") for w in others], add_special_tokens=False)]
        self._remember(others, np.array([i for ids in made for i in ids], dtype="<u4"), np.cumsum([len(ids) for ids in made], dtype=np.int64))
        return np.array(list(map(self.numbers.__getitem__, words)), dtype=np.int64)

    def _remember(self, words: list[bytes], ids: np.ndarray, ends: np.ndarray) -> None:
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words))))
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + ends])


@lru_cache(maxsize=2)
def _encoder(file_text: str) -> WordEncoder:
    """One encoder per worker process, with what it remembers."""
    return WordEncoder(file_text)


def _write(batches: Iterator[pa.RecordBatch], folder: str, vocabulary: Broadcast[str], end_id: int) -> Iterator[pa.RecordBatch]:
    """Write the documents of a task, which come in order, as one part, and describe it."""
    encoder = _encoder(vocabulary.value)
    kind = np.dtype("<u2" if max(encoder.size - 1, end_id) < 1 << 16 else "<u4")
    store, path = fs.FileSystem.from_uri(folder)
    name = f"part-{uuid.uuid4().hex}"
    end = np.array([end_id], dtype="<u4").tobytes()
    ids, offsets = [], [np.zeros(1, dtype="<i8")]
    total = 0
    with store.open_output_stream(f"{path}/{name}.tokens") as out:
        for batch in parts(batches, 1500):
            made = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            lengths = np.array([len(m) // 4 + 1 for m in made], dtype="<i8")
            offsets.append(total + np.cumsum(lengths))
            total += int(lengths.sum())
            ids.append(batch.column("id"))
            out.write(np.frombuffer(b"".join(x for m in made for x in (m, end)), dtype="<u4").astype(kind).tobytes())
    if ids:
        with store.open_output_stream(f"{path}/{name}.offsets") as out:
            out.write(np.concatenate(offsets).tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array([name]), pa.array([kind.itemsize], pa.int32()), ids[0][:1], pa.array([total], pa.int64()),
             pa.ListArray.from_arrays(pa.array([0, sum(map(len, ids))], pa.int32()), pa.concat_arrays(ids))],
            ["name", "width", "first_id", "n_tokens", "ids"])


def write_token_files(docs: DataFrame, folder: str, vocabulary: Broadcast[str], end_id: int,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode all docs and write them in ascending order of ids to ``folder``, which every
    executor must reach under this address.  ``end_id`` follows every document.

    Returns the manifest: name, width (bytes of a token), ids (of the documents in the part),
    n_tokens and base (tokens of all parts before).  NULL and empty texts have the end id
    alone; rows with a NULL id come first; rows with equal ids follow each other.  No rows give
    an empty manifest.
    """
    use_small_batches(docs.sparkSession)
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1])
    id_type = source.schema["id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write(batches, folder, vocabulary, end_id)

    written = stored(
        source.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(
            write, f"name string, width int, first_id {id_type}, n_tokens long, ids array<{id_type}>"),
        "token-parts")
    # One small row per part.
    before = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    bases = written.select("name", "first_id", "n_tokens").select("name", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))
    return written.join(bases, "name").select("name", "width", "ids", "n_tokens", "base")


def _mapped(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A file as an array: mapped into memory where the store is a local or mounted disk."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype=kind, mode="r")
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read(), dtype=kind)


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, path = fs.FileSystem.from_uri(folder)
    for batch in batches:
        for i in range(batch.num_rows):
            name, width, base = (batch.column(c)[i].as_py() for c in ("name", "width", "base"))
            ids = batch.column("ids")[i].values
            offsets = _mapped(store, f"{path}/{name}.offsets", "<i8")
            tokens = _mapped(store, f"{path}/{name}.tokens", f"<u{width}")
            for at in range(0, len(ids), 500):
                ends = offsets[at : at + 501]
                own = [tokens[a:b].astype("<u4").tobytes() for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [ids[at : at + 500], pa.array(base + ends[:-1]), pa.array(np.diff(ends)), pa.array(own, pa.binary())],
                    ["id", "start", "n_tokens", "tokens"])


def read_token_files(manifest: DataFrame, folder: str, id_column: str = "doc_id") -> DataFrame:
    """One row per document: id, start (tokens of all documents before it), n_tokens and tokens
    (the ids as unsigned little-endian 32-bit integers)."""
    id_type = manifest.schema["ids"].dataType.elementType.simpleString()
    # The manifest is small but its files are not: a given number keeps Spark from joining the tasks,
    # and dealing the rows in turn from keeping those that the manifest was made with.
    tasks = max(1, manifest.count())
    return manifest.repartition(tasks).mapInArrow(partial(_read, folder=folder), f"id {id_type}, start long, n_tokens long, tokens binary").withColumnRenamed("id", id_column)


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and read them back: places, lengths and checksums."""
    vocabulary = shared_text(spark, tokenizer_path("word_bpe_49k.json", tokenizer_dir))
    folder = scratch_path(spark, "token-files")
    manifest = write_token_files(read_table(spark, sf_dir, "documents"), folder, vocabulary, end_id=1)
    return read_token_files(manifest, folder).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
