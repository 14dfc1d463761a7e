"""Exact search for the nearest labelled place on the globe.

Labelled places are sorted along a curve that keeps neighbours together.  The curve jumps now and
then, so long stretches of it are halved across their widest side until blocks of near places remain.  Of every block only a pivot (one of its places) and the distance to its farthest
place are known everywhere; by the triangle inequality these two rule out all but a few blocks
for a place in question.  Places in question travel in groups, so a block is joined with groups
of neighbours, never with single rows, and no block or group outgrows a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.operators.reuse import pinned

EARTH_RADIUS_M = 6_371_000
BLOCK_PLACES = 256
GROUP_PLACES = 256
# Stretches of the curve that are halved into blocks or groups hold so many of them.
STRETCH = 256
# Bounds what is known everywhere to 20 MB; blocks grow instead.
MAX_BLOCKS = 500_000
# Places whose distances differ by less than a micrometre are equally near.
SAME_DISTANCE_M = 1e-6


def is_position(latitude: Column, longitude: Column) -> Column:
    """Whether two numbers are a position; NULL, NaN and 0.0 stand for an unknown one."""
    known = latitude.between(-90, 90) & longitude.between(-180, 180) & (latitude != 0) & (longitude != 0)
    return F.coalesce(known, F.lit(False))


def _spread(bits: Column) -> Column:
    """The 31 bits of a number with a zero before each."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
    return bits


def _along_curve(places: DataFrame) -> DataFrame:
    """places with their unit vectors x, y, z, sorted so that neighbours lie together."""
    lat, lon = F.radians("latitude"), F.radians(F.when(F.col("longitude") == -180, 180.0).otherwise(F.col("longitude")))
    steps = float((1 << 31) - 1)
    curve = _spread(((F.col("latitude") + 90) / 180 * steps).cast("long")).bitwiseOR(
        F.shiftleft(_spread(((F.col("longitude") + 180) / 360 * steps).cast("long")), 1))
    order = ["curve", "latitude", "longitude"]
    return places.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat), "curve": curve}) \
        .repartitionByRange(*order).sortWithinPartitions(*order).drop("curve")


def _groups(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The same rows in tables of ``size`` rows; the last one may be smaller."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < size:
            continue
        table = pa.Table.from_batches(held)
        full = table.num_rows - table.num_rows % size
        yield from (table.slice(at, size) for at in range(0, full, size))
        held = table.slice(full).to_batches()
    if any(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def _vectors(table: pa.Table) -> np.ndarray:
    return np.column_stack([table[c].to_numpy() for c in "xyz"])


def _neighbours(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The same rows in tables of at most ``size`` places that lie close together."""
    for table in _groups(batches, STRETCH * size):
        places = _vectors(table)
        parts = [np.arange(len(places))]
        while parts:
            rows = parts.pop()
            if len(rows) <= size:
                yield table.take(pa.array(rows))
                continue
            widest = np.ptp(places[rows], axis=0).argmax()
            half = len(rows) // 2
            rows = rows[np.argpartition(places[rows, widest], half)]
            parts += [rows[:half], rows[half:]]


def _middle(places: np.ndarray) -> np.ndarray:
    """The place nearest to the centre of all."""
    return places[((places - places.mean(axis=0)) ** 2).sum(axis=1).argmin()]


def _chords(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Straight distances between all of a and all of b, on the unit sphere."""
    return np.sqrt(sum((a[:, None, k] - b[None, :, k]) ** 2 for k in range(3)))


def _cut(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """A row per block: its id, pivot, radius, places and labels."""
    for number, table in enumerate(_neighbours(batches, size)):
        places = _vectors(table)
        pivot = _middle(places)
        yield pa.RecordBatch.from_pylist([{
            "block": (table["task"][0].as_py() << 32) + number, "pivot": pivot.tolist(), "radius": float(_chords(pivot[None], places).max()),
            "places": places.tobytes(), "labels": table["label"].to_pylist(),
        }], schema=pa.schema([("block", pa.int64()), ("pivot", pa.list_(pa.float64())), ("radius", pa.float64()),
                              ("places", pa.binary()), ("labels", pa.list_(table["label"].type))]))


def _candidates(batches: Iterator[pa.RecordBatch], ids: np.ndarray, pivots: np.ndarray, radii: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For every group of places the blocks that may hold the nearest place of one of them."""
    slack = 2 * SAME_DISTANCE_M / EARTH_RADIUS_M
    for table in _neighbours(batches, GROUP_PLACES):
        places = _vectors(table)
        middle = _middle(places)[None]
        reach = _chords(middle, places).max()
        away = _chords(middle, pivots)[0]
        near = np.flatnonzero(away - radii <= away.min() + 2 * reach + slack)
        away = _chords(places, pivots[near])
        wanted = away - radii[near] <= away.min(axis=1, keepdims=True) + slack
        for k in np.flatnonzero(wanted.any(axis=0)):
            some = table.filter(pa.array(wanted[:, k]))
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([ids[near[k]]], pa.int64()), "latitude": [some["latitude"].to_pylist()],
                "longitude": [some["longitude"].to_pylist()], "asked": [places[wanted[:, k]].tobytes()]})


def _nearest_in_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nearest place of the block for every place of a group, with the least label of those equally near."""
    for batch in batches:
        for row in range(batch.num_rows):
            one = {name: batch.column(name)[row] for name in batch.schema.names}
            asked, places = (np.frombuffer(one[c].as_py(), dtype=np.float64).reshape(-1, 3) for c in ("asked", "places"))
            labels = one["labels"].as_py()
            names = sorted(set(labels))
            rank = {name: i for i, name in enumerate(names)}
            ranks = np.array([rank[label] for label in labels])
            distances, found = [], []
            step = max(1, 1_000_000 // len(places))
            for at in range(0, len(asked), step):
                part = asked[at : at + step]
                chords = _chords(part, places)
                best = chords.argmin(axis=1)
                least = chords.min(axis=1, keepdims=True)
                found += np.where(chords <= least + SAME_DISTANCE_M / EARTH_RADIUS_M, ranks, len(names)).min(axis=1).tolist()
                across = np.sqrt(((part + places[best]) ** 2).sum(axis=1))
                distances += (2 * EARTH_RADIUS_M * np.arctan2(least[:, 0], across)).tolist()
            yield pa.RecordBatch.from_arrays(
                [one["latitude"].values, one["longitude"].values, pa.array(distances, pa.float64()),
                 pa.array([names[i] for i in found], one["labels"].type.value_type)],
                ["latitude", "longitude", "distance_m", "label"])


def nearest_label(places: DataFrame, labelled: DataFrame) -> DataFrame:
    """The label of the nearest labelled place for every different place.

    Both inputs hold ``latitude`` and ``longitude`` (double, in degrees, all valid positions);
    ``labelled`` also holds ``label``, without NULLs.  Returns latitude, longitude, ``label``
    and ``distance_m``, the great-circle distance in metres.  Of labels that are equally near
    the least one is taken, so neither the order nor copies of rows matter.  Without labelled
    places the result is empty.
    """
    label_type = labelled.schema["label"].dataType.simpleString()
    known = pinned(labelled.groupBy("latitude", "longitude").agg(F.min("label").alias("label")))
    size = max(BLOCK_PLACES, -(-known.count() // MAX_BLOCKS))
    blocks = pinned(_along_curve(known).withColumn("task", F.spark_partition_id()).mapInArrow(
        partial(_cut, size=size), f"block long, pivot array<double>, radius double, places binary, labels array<{label_type}>"))
    guide = blocks.select("block", "pivot", "radius").collect()
    if not guide:
        return places.sparkSession.createDataFrame([], f"latitude double, longitude double, label {label_type}, distance_m double")
    search = partial(_candidates, ids=np.array([b.block for b in guide]), pivots=np.array([b.pivot for b in guide]), radii=np.array([b.radius for b in guide]))
    groups = _along_curve(places.select("latitude", "longitude").distinct()).mapInArrow(
        search, "block long, latitude array<double>, longitude array<double>, asked binary")
    found = groups.join(blocks.select("block", "places", "labels"), "block").mapInArrow(
        _nearest_in_block, f"latitude double, longitude double, distance_m double, label {label_type}")
    best = found.groupBy("latitude", "longitude").agg(
        F.min("distance_m").alias("distance_m"), F.collect_list(F.struct("distance_m", "label")).alias("near"))
    equal = F.filter("near", lambda n: n["distance_m"] <= F.col("distance_m") + SAME_DISTANCE_M)
    return best.select("latitude", "longitude", F.array_min(F.transform(equal, lambda n: n["label"])).alias("label"), "distance_m")
