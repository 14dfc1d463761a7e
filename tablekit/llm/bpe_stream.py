"""Byte-level byte-pair encoding and decoding as streams.

Encoding.  Text falls into pieces (a word with the blank before it, a number, a run of
signs) that never share a token, so the encoder starts afresh at each piece, and the tokens
of frequent pieces are remembered.  A piece of any length is encoded with bounded lookahead:
for every position, one token can end the encoding of the bytes so far, and it follows from
the token before it.  Whatever comes next, the final encoding has a token boundary within
the last ``lookahead`` positions, where ``lookahead`` is the length of the longest token that
the merge list makes.  Once the encodings that end at those positions begin alike, that
beginning is final and is emitted.

Decoding.  Token ids give bytes, and an incremental UTF-8 decoder turns them into text as soon
as characters are complete.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.batches import parts, use_small_batches
from tablekit.llm.vocabulary import shared_text, tokenizer_path
from tablekit.session import read_table

BLANK = r"\p{White_Space}"
# The piece pattern of the public byte-level vocabularies.
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{BLANK}\p{{L}}\p{{N}}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+"
)
WIDE_GAP = regex.compile(rf"[{BLANK}] [{BLANK}]")
BEFORE_WORD = regex.compile(rf"(?= [^{BLANK}])")
LONG_PIECE = 200
EMIT_EVERY = 4096
REMEMBERED = 250_000


def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabulary files: printable
    Latin-1 characters stand for themselves, other bytes for the code points from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class MergeList:
    """A byte-level vocabulary and its merges, from the text of a tokenizer file."""

    def __init__(self, file_text: str):
        data = json.loads(file_text)
        alphabet = byte_alphabet()
        vocab = data["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.bytes_of = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for piece, i in vocab.items():
            if piece not in self.special:
                self.bytes_of[i] = bytes(alphabet[c] for c in piece)
        self.single = [vocab[c] for c, _ in sorted(alphabet.items(), key=lambda x: x[1])]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"]]
        # Rank and result of a merge in one number, so that the smallest is the next merge.
        self.merges = {vocab[a] << 20 | vocab[b]: rank << 20 | vocab[a + b] for rank, (a, b) in enumerate(pairs)}
        self._pairs = np.array(sorted(self.merges), dtype=np.int64)
        self._merged = np.array([self.merges[p] for p in self._pairs.tolist()], dtype=np.int64)
        self.made = {self.bytes_of[i]: i for i in [*self.single, *(m & 0xFFFFF for m in self.merges.values())]}
        self.lookahead = max(map(len, self.made))
        for text, i in self.special.items():
            self.bytes_of[i] = text.encode()
        self._fits: dict[tuple[int, int], bool] = {}

    def merge(self, data: bytes) -> list[int]:
        """Tokens of a short piece: the earliest merge of the list is made first."""
        ids = [self.single[b] for b in data]
        none = 1 << 62
        get = self.merges.get
        while len(ids) > 1:
            options = [get(a << 20 | b, none) for a, b in zip(ids, ids[1:])]
            best = min(options)
            if best == none:
                break
            at = options.index(best)
            ids[at : at + 2] = [best & 0xFFFFF]
        return ids

    def merge_all(self, data: bytes, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of many short pieces at once, as (owners, ids): ``owner`` has the number of the
        piece of every byte, in ascending order.  Each step makes the next merge of every piece."""
        none = np.int64(1 << 62)
        ids = np.array(self.single, dtype=np.int64)[np.frombuffer(data, dtype=np.uint8)]
        done = []
        while len(ids):
            pairs = (ids << 20) | np.append(ids[1:], 0)
            at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
            same = np.append(owner[1:] == owner[:-1], False)
            merge = np.where((self._pairs[at] == pairs) & same, self._merged[at], none)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.repeat(np.minimum.reduceat(merge, first), np.diff(np.append(first, len(ids))))
            over = best == none
            done.append((owner[over], ids[over]))
            here = np.flatnonzero((merge == best) & ~over)
            here = here[np.diff(owner[here], prepend=-1) > 0]
            ids[here] = merge[here] & 0xFFFFF
            over[here + 1] = True
            ids, owner = ids[~over], owner[~over]
        owners, tokens = (np.concatenate(x) for x in zip(*done)) if done else (owner, ids)
        order = np.argsort(owners, kind="stable")
        return owners[order], tokens[order]

    def follows(self, left: int | None, right: int) -> bool:
        """Whether two tokens can stand side by side in an encoding."""
        if left is None:
            return self.merge(self.bytes_of[right]) == [right]
        if (known := self._fits.get((left, right))) is None:
            known = self.merge(self.bytes_of[left] + self.bytes_of[right]) == [left, right]
            if len(self._fits) < REMEMBERED:
                self._fits[left, right] = known
        return known


class PieceEncoder:
    """Encodes one piece of any length, given bit by bit, in memory that doesn't grow with it."""

    def __init__(self, merges: MergeList):
        self.merges = merges
        self.data = b""
        # For every position of ``data``: the token that ends there and the position where it begins.
        self.ends: list[tuple[int | None, int]] = [(None, 0)]

    def push(self, data: bytes) -> list[int]:
        """Tokens that are final after these bytes."""
        out: list[int] = []
        for start in range(0, len(data), EMIT_EVERY):
            self._extend(data[start : start + EMIT_EVERY])
            out += self._emit(range(max(0, len(self.data) - self.merges.lookahead + 1), len(self.data) + 1))
        return out

    def finish(self) -> list[int]:
        """The remaining tokens."""
        return self._emit([len(self.data)])

    def _extend(self, more: bytes) -> None:
        self.data += more
        known, follows = self.merges.made.get, self.merges.follows
        for end in range(len(self.ends), len(self.data) + 1):
            for start in range(end - 1, max(-1, end - self.merges.lookahead - 1), -1):
                token = known(self.data[start:end])
                if token is not None and follows(self.ends[start][0], token):
                    self.ends.append((token, start))
                    break

    def _emit(self, possible: Iterable[int]) -> list[int]:
        """Emit what the encodings up to all possible last boundaries share."""
        reached = set(possible)
        while len(reached) > 1:
            last = max(reached)
            reached.remove(last)
            reached.add(self.ends[last][1])
        cut = at = reached.pop()
        out = []
        while at:
            token, at = self.ends[at]
            out.append(token)
        self.data = self.data[cut:]
        self.ends = [(self.ends[cut][0], 0), *((t, s - cut) for t, s in self.ends[cut + 1 :])]
        return out[::-1]


class Encoder:
    """Encodes whole texts as the vocabulary's own tokenizer does, without adding tokens.

    A blank before a word always begins a new piece, so texts are cut there.  ``known`` has the
    tokens of words after a blank, ``opening`` those of words that begin a text."""

    def __init__(self, merges: MergeList):
        self.merges = merges
        self.special = regex.compile("|".join(map(regex.escape, sorted(merges.special, key=len, reverse=True))) or r"(?!)")
        self.known: dict[str, bytes] = {}
        self.opening: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers."""
        parts = [self._around_special(text) if self.special.search(text) else [text] for text in texts]
        cells = [self._cells(part) for some in parts for part in some if isinstance(part, str)]
        self._learn(self.opening, {c[0] for c in cells}, "")
        self._learn(self.known, set().union(*(c[1:] for c in cells)), " ")
        made = (b"".join([self.opening[c[0]], *map(self.known.__getitem__, c[1:])]) for c in cells)
        return [b"".join([next(made) if isinstance(part, str) else part for part in some]) for some in parts]

    def forget(self) -> None:
        """Free the remembered words."""
        self.known.clear()
        self.opening.clear()

    def _around_special(self, text: str) -> list[str | bytes]:
        out, at = [], 0
        for found in self.special.finditer(text):
            out += [text[at : found.start()], np.int32(self.merges.special[found[0]]).tobytes()]
            at = found.end()
        return [*out, text[at:]]

    def _cells(self, text: str) -> list[str]:
        if WIDE_GAP.search(text):
            first, *rest = BEFORE_WORD.split(text)
            return [first, *(cell[1:] for cell in rest)]
        return text.split(" ")

    def _learn(self, known: dict[str, bytes], words: set[str], blank: str) -> None:
        new = words.difference(known)
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = words
        short = [w for w in new if len(w) < LONG_PIECE // 4]
        known.update((w, self._long(blank + w)) for w in new if len(w) >= LONG_PIECE // 4)
        if not short:
            return
        cells = [blank + w for w in short]
        pieces = [PIECES.findall(cell) for cell in cells]
        coded = [p.encode("utf-8") for ps in pieces for p in ps]
        of_piece = np.repeat(np.arange(len(short)), [len(ps) for ps in pieces])
        owners, ids = self.merges.merge_all(b"".join(coded), np.repeat(np.arange(len(coded)), [len(p) for p in coded]))
        ends = (4 * np.searchsorted(of_piece[owners], np.arange(1, len(short) + 1))).tolist()
        data = ids.astype("<i4").tobytes()
        known.update(zip(short, (data[a:b] for a, b in zip([0, *ends], ends))))

    def _long(self, text: str) -> bytes:
        ids: list[int] = []
        for piece in PIECES.finditer(text):
            data = piece[0].encode("utf-8")
            if len(data) <= LONG_PIECE:
                ids += self.merges.merge(data)
            else:
                stream = PieceEncoder(self.merges)
                ids += stream.push(data)
                ids += stream.finish()
        return np.array(ids, dtype="<i4").tobytes()


class Decoder:
    """Turns token ids into text bit by bit; bytes that are no UTF-8 become U+FFFD."""

    def __init__(self, merges: MergeList):
        self.bytes_of = merges.bytes_of.__getitem__
        self.text = codecs.getincrementaldecoder("utf-8")("replace")

    def push(self, ids: list[int]) -> str:
        """Characters that are complete after these tokens."""
        return self.text.decode(b"".join(map(self.bytes_of, ids)))

    def finish(self) -> str:
        """What an unfinished character at the end becomes."""
        return self.text.decode(b"", True)


@lru_cache(maxsize=2)
def _encoder(file_text: str) -> Encoder:
    """One encoder per worker process, with what it remembers."""
    return Encoder(MergeList(file_text))


def _decode(merges: MergeList, ids: np.ndarray) -> str:
    decoder = Decoder(merges)
    pieces = [decoder.push(ids[at : at + EMIT_EVERY].tolist()) for at in range(0, len(ids), EMIT_EVERY)]
    return "".join([*pieces, decoder.finish()])


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: Broadcast[str], decoded: bool) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(vocabulary.value)
    for batch in parts(batches):
        ids = [np.frombuffer(made, dtype="<i4") for made in encoder.encode([text or "" for text in batch.column("text").to_pylist()])]
        tokens = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(np.concatenate(ids)))
        texts = pa.array([_decode(encoder.merges, own) for own in ids] if decoded else [None] * len(ids), pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("row"), tokens, texts], ["row", "tokens", "decoded"])
    # The worker process goes on to other tasks, which need the memory for their own work.
    encoder.forget()


def encode_texts(docs: DataFrame, vocabulary: Broadcast[str], text_column: str = "text", decoded_column: str | None = None) -> DataFrame:
    """docs with the text replaced by ``tokens``, an array of token ids; a NULL text counts as
    empty and an empty text has no tokens.  Other columns stay; one named tokens is replaced.

    ``decoded_column`` names a column for the text that the tokens decode to.  That takes the
    same pass, so each task needs one Python process instead of two.
    """
    use_small_batches(docs.sparkSession)
    rest = [c for c in docs.columns if c not in (text_column, "tokens", decoded_column)]
    row = F.struct(*rest) if rest else F.struct(F.lit(0).alias("none"))
    rows = docs.select(F.col(text_column).alias("text"), row.alias("row"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encoded(batches, vocabulary, decoded_column is not None)

    done = rows.mapInArrow(encoded, f"row {rows.schema['row'].dataType.simpleString()}, tokens array<int>, decoded string")
    texts = [F.col("decoded").alias(decoded_column)] if decoded_column else []
    return done.select(*(F.col("row").getField(c).alias(c) for c in rest), "tokens", *texts)


def decoded_text(tokens: Column, vocabulary: Broadcast[str]) -> Column:
    """The text of an array of token ids, special tokens included; NULL for a NULL array."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        merges = _encoder(vocabulary.value).merges
        arrays = (column[i].values for i in range(len(column)))
        return pa.array([None if ids is None else _decode(merges, ids.to_numpy()) for ids in arrays], pa.string())

    return decode(tokens)


def encoded_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and checksums of every document's tokens and of the text decoded from them."""
    vocabulary = shared_text(spark, tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    tokens = encode_texts(read_table(spark, sf_dir, "documents").select("doc_id", "text"), vocabulary, decoded_column="decoded")
    return tokens.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("tokens", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
