"""Find text that repeats itself at a fixed distance, such as a sentence or a menu said over and over.

A *run* is a longest stretch of words that has a period q (words q apart are equal) and holds
the period at least four times.  Runs are found by internal pattern matching, for many texts at
once:

1. The words of the texts, as numbers, form one sequence with a different separator after each
   text.  Its suffix array is sorted by doubling: after step k, suffixes are in the order of their
   first 2^k words, so all occurrences of any block of 2^k words stand side by side.
2. A run of period q holds a block of 2^k words, with q <= 2^k < 2q, that begins at a multiple of
   2^k.  Inside the run, occurrences of that block form a progression with step q, and the next or
   the last one lies inside the run as well.  A wavelet tree over the suffix array answers where
   the nearest occurrences before and after a block are; their distances are the candidate periods.
3. Each candidate is extended in both directions as far as its words repeat.  What is long enough
   is a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.batches import use_small_batches

SLICE_BYTES = 3_000_000
LEAST_WORDS = 6
LEAST_PERIODS = 4
BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def word_numbers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for every word data[start:end], equal for equal words."""
    lengths = ends - starts
    bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    letters = data[~BLANKS[data]]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    return words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)


class SuffixOrder:
    """The suffixes of a sequence in order, with the order by their first 1, 2, 4, ... items.

    ``ranks[k][i]`` is the place in ``suffixes`` of the first suffix that begins with the same 2^k
    items as suffix i; ``sizes[k][i]`` is how many do.  The doubling ends at blocks of ``longest``
    items or when no block occurs twice."""

    def __init__(self, items: np.ndarray, longest: int):
        n = len(items)
        self.suffixes = np.argsort(items, kind="stable")
        rank, size = np.zeros(n, dtype=np.int32), np.zeros(n, dtype=np.int32)
        slots, key = np.arange(n), items[self.suffixes]
        self.ranks: list[np.ndarray] = []
        self.sizes: list[np.ndarray] = []
        while True:
            first = np.flatnonzero(np.diff(key, prepend=key[:1] - 1))
            many = np.diff(first, append=len(key))
            held = self.suffixes[slots]
            rank, size = rank.copy(), size.copy()
            rank[held], size[held] = np.repeat(slots[first], many), np.repeat(many, many)
            self.ranks.append(rank)
            self.sizes.append(size)
            slots = slots[np.repeat(many, many) > 1]
            step = 1 << (len(self.ranks) - 1)
            if not len(slots) or 2 * step > longest:
                return
            held = self.suffixes[slots]
            # A block that occurs twice has no separator, so another item always follows it.
            key = rank[held].astype(np.int64) * n + rank[held + step]
            order = np.argsort(key, kind="stable")
            key = key[order]
            self.suffixes[slots] = held[order]

    def common(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """How many items are equal from each a and b on, or before them."""
        n, total = len(self.suffixes), np.zeros(len(a), dtype=np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            step, rank = 1 << k, self.ranks[k]
            going = np.arange(len(a))
            while len(going):
                x, y = (a[going] + total[going], b[going] + total[going]) if forward else (a[going] - total[going] - step, b[going] - total[going] - step)
                inside = (x >= 0) & (y >= 0) & (x < n) & (y < n)
                going, x, y = going[inside], x[inside], y[inside]
                going = going[rank[x] == rank[y]]
                total[going] += step
        return total


class WaveletTree:
    """Order statistics over ranges of an array of the numbers below its length."""

    def __init__(self, values: np.ndarray):
        self.bits = range(max(1, int(len(values) - 1).bit_length()) - 1, -1, -1)
        self.zeros: list[np.ndarray] = []
        for bit in self.bits:
            zero = values >> bit & 1 == 0
            self.zeros.append(np.concatenate([[0], np.cumsum(zero)]).astype(np.int32))
            values = np.concatenate([values[zero], values[~zero]])

    def below(self, left: np.ndarray, right: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values in values[left:right] are less than limit."""
        count = np.zeros(len(left), dtype=np.int64)
        for bit, zeros in zip(self.bits, self.zeros):
            a, b, one = zeros[left], zeros[right], limit >> bit & 1 == 1
            count += np.where(one, b - a, 0)
            left, right = np.where(one, zeros[-1] + left - a, a), np.where(one, zeros[-1] + right - b, b)
        return count

    def nth(self, left: np.ndarray, right: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The value in values[left:right] that has n values below it there."""
        value = np.zeros(len(left), dtype=np.int64)
        for bit, zeros in zip(self.bits, self.zeros):
            a, b = zeros[left], zeros[right]
            one = n >= b - a
            n = np.where(one, n - (b - a), n)
            value += np.where(one, 1 << bit, 0)
            left, right = np.where(one, zeros[-1] + left - a, a), np.where(one, zeros[-1] + right - b, b)
        return value


def runs_in(items: np.ndarray, longest: int) -> np.ndarray:
    """(start, end, period) of every run, by start.  ``items`` ends with a separator, an item that
    occurs once, and has one between texts; no text has more than ``longest`` items."""
    order = SuffixOrder(items, max(1, longest // (LEAST_PERIODS // 2)))
    blocks = []
    for k, (rank, size) in enumerate(zip(order.ranks, order.sizes)):
        at = np.arange(0, len(items), 1 << k)
        at = at[size[at] >= (2 if k else LEAST_WORDS)]  # a run holds its block that often
        blocks.append((at, rank[at], rank[at] + size[at], np.full(len(at), 1 << k)))
    at, left, right, length = (np.concatenate(x) for x in zip(*blocks))
    if not len(at):
        return np.empty((0, 3), dtype=np.int64)
    tree = WaveletTree(order.suffixes)
    in_windows = tree.below(left, right, np.minimum(at + length + 1, len(items) - 1)) - tree.below(left, right, np.maximum(at - length, 0))
    at, left, right, length = (x[in_windows > 1] for x in (at, left, right, length))
    before = tree.below(left, right, at)
    has_next, has_last = before + 1 < right - left, before > 0
    after = tree.nth(left[has_next], right[has_next], before[has_next] + 1)
    last = tree.nth(left[has_last], right[has_last], before[has_last] - 1)
    begin = np.concatenate([at[has_next], last])
    period = np.concatenate([after - at[has_next], at[has_last] - last])
    near = period <= np.concatenate([length[has_next], length[has_last]])
    begin, period = np.unique(np.stack([begin[near], period[near]]), axis=1)
    start = begin - order.common(begin, begin + period, forward=False)
    end = begin + order.common(begin, begin + period, forward=True) + period
    long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    # Multiples of a period give the same stretch; the smallest one comes first.
    found = np.unique(np.stack([start[long], end[long], period[long]], axis=1), axis=0)
    fresh = np.ones(len(found), dtype=bool)
    fresh[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    return found[fresh]


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says."""
    first = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - first, lengths)


def analyse(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, bytes]]:
    """(number of words, runs as (start, length, period), text with each run cut to one period) of
    every text.  The words that are left are joined by one blank."""
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8).copy()
    edges = np.flatnonzero(np.diff(~BLANKS[data], prepend=False))
    starts, ends = edges[::2], edges[1::2]
    counts = np.diff(np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts])), prepend=0)
    numbers = word_numbers(data, starts, ends)
    owner = np.repeat(np.arange(len(texts)), counts)
    first = np.concatenate([[0], np.cumsum(counts + 1)])  # where each text begins among the items
    items = np.empty(len(numbers) + len(texts), dtype=np.int64)
    items[first[1:] - 1] = len(numbers) + np.arange(len(texts))
    places = np.arange(len(numbers)) + owner
    items[places] = numbers
    runs = runs_in(items, int(counts.max(initial=0)))

    dropped = np.zeros(len(items) + 1, dtype=np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 1], -1)
    gone = np.cumsum(dropped)[places] > 0
    data[ends] = 0x20
    kept = ~BLANKS[data]
    kept[ends] = True
    kept[_ragged(starts[gone], ends[gone] - starts[gone] + 1)] = False
    sizes = np.where(gone, 0, ends - starts + 1)
    bounds = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
    left = data[kept].tobytes()
    of_text = np.searchsorted(runs[:, 0], first)
    for i in range(len(texts)):
        own = runs[of_text[i] : of_text[i + 1]]
        own = np.stack([own[:, 0] - first[i], own[:, 1] - own[:, 0], own[:, 2]], axis=1)
        yield int(counts[i]), own[np.lexsort((own[:, 2], own[:, 0]))], left[bounds[i] : max(bounds[i], bounds[i + 1] - 1)]


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).fill_null(b"")
        sizes = np.cumsum(pa.compute.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.flatnonzero(np.diff(sizes // SLICE_BYTES, prepend=0))
        for a, b in zip([0, *cuts], [*cuts, len(texts)]):
            if a == b:
                continue
            n_words, runs, left = zip(*analyse(texts[a:b].to_pylist()))
            columns = np.concatenate(runs).T
            fields = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(run))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()), fields)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id")[a:b], pa.array(n_words, pa.int64()), lists, pa.array(left, pa.binary()).cast(pa.string())],
                ["id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The runs of every text, and the text without their repetitions.

    Columns: the id, n_words, runs (start counted in words, length, period; by start, then
    period) and collapsed (the words left when every run keeps its first period, joined by one
    blank).  Words are separated by ASCII white space and compared as given.  NULL and empty
    texts have no words; rows with a NULL or repeated id are texts of their own.
    """
    use_small_batches(docs.sparkSession)
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    found = source.mapInArrow(_found, f"id {id_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return found.withColumnRenamed("id", id_column)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, its longest run (of equal ones the first, then that of the
    smallest period) with the exponent in thousandths, and checksums of all runs and of the
    collapsed text."""
    longest = F.sort_array(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"])))
    best = F.get(longest, 0)
    length, period = -best["col1"], best["period"]
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
