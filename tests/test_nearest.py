"""Nearest labelled places against brute force over made-up positions."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablekit.operators import nearest
from tablekit.plans.collisions import fill_district

RADIUS = 6_371_000


def distance(a, b):
    """Haversine distance in metres."""
    (lat1, lon1), (lat2, lon2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lat1 - lat2) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return 2 * RADIUS * math.asin(min(1, math.sqrt(h)))


def expected(rows):
    valid = lambda lat, lon: None not in (lat, lon) and -90 <= lat <= 90 and -180 <= lon <= 180 and lat != 0 and lon != 0
    known = {(lat, lon, b) for _, b, lat, lon in rows if b is not None and valid(lat, lon)}
    out = []
    for i, borough, lat, lon in rows:
        if borough is not None:
            out.append((i, borough, "report", None))
        elif not valid(lat, lon) or not known:
            out.append((i, "Unknown", "none", None))
        else:
            away = [(distance((lat, lon), (a, b)), name) for a, b, name in known]
            least = min(away)[0]
            out.append((i, min(name for d, name in away if d <= least + 1e-5), "position", least))
    return sorted(out, key=str)


def filled(spark, rows):
    df = spark.createDataFrame(rows, "collision_id long, borough string, latitude double, longitude double")
    return sorted((tuple(r) for r in fill_district(df).collect()), key=str)


def same(got, wanted):
    assert len(got) == len(wanted)
    for g, w in zip(got, wanted):
        assert g[:3] == w[:3] and (g[3] == w[3] or g[3] == pytest.approx(w[3], abs=1e-3)), (g, w)


def by_key(rows):
    return sorted(rows, key=lambda r: (str(r[0]), r[2], r[1], r[3] or 0))


@pytest.mark.parametrize("block,group", [(4, 3), (64, 16), (1024, 256)])
def test_nearest_equals_brute_force(spark, monkeypatch, block, group):
    monkeypatch.setattr(nearest, "BLOCK_PLACES", block)
    monkeypatch.setattr(nearest, "GROUP_PLACES", group)
    rng = random.Random(block)
    city = lambda: (rng.gauss(40.7, 0.05), rng.gauss(-73.9, 0.05))
    globe = lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180))
    rows = [(i, rng.choice(["A", "B", "É", "a"]), *rng.choice([city, city, globe])()) for i in range(300)]
    rows += [(i, None, *rng.choice([city, globe])()) for i in range(300, 500)]
    # Equal positions with different districts, both sides of the date line, and the poles.
    rows += [(500, "Z", 10.0, 10.0), (501, "Y", 10.0, 10.0), (502, None, 10.0, 10.0), (503, "W", -40.0, 180.0), (504, None, -40.0, -180.0), (505, None, 90.0, 5.0)]
    same(by_key(filled(spark, rows)), by_key(expected(rows)))


def test_equally_near_districts_and_rows_without_position(spark):
    rows = [(1, "South", 40.5, -73.5), (2, "North", 40.75, -73.5), (3, None, 40.625, -73.5), (3, None, 40.625, -73.5), (None, None, 40.5, -73.5),
            (4, None, None, -73.5), (5, None, 0.0, -73.5), (6, None, -0.0, 5.0), (7, None, 91.0, 5.0), (9, "", 0.0, 0.0)]
    got = filled(spark, rows + [(8, None, float("nan"), 5.0)])
    assert (8, "Unknown", "none", None) in got
    got.remove((8, "Unknown", "none", None))
    same(by_key(got), by_key(expected(rows)))
    assert [r[1] for r in got if r[0] == 3] == ["North", "North"]


def test_without_any_known_district(spark):
    assert filled(spark, [(1, None, 1.0, 1.0)]) == [(1, "Unknown", "none", None)]
    assert filled(spark, []) == []


def test_few_blocks_are_searched_for_a_place(spark):
    places = spark.range(40000).selectExpr("40.5 + 0.4 * rand(1) AS latitude", "-74.2 + 0.5 * rand(2) AS longitude", "'a' AS label")
    sorted_places = pa.Table.from_pandas(nearest._along_curve(places.coalesce(1)).withColumn("task", F.lit(0)).toPandas())
    blocks = [row for b in nearest._cut(iter(sorted_places.to_batches()), 256) for row in b.to_pylist()]
    ids, pivots, radii = (np.array([b[c] for b in blocks]) for c in ("block", "pivot", "radius"))
    asked = sum(len(row["latitude"]) for b in nearest._candidates(iter(sorted_places.to_batches()), ids, pivots, radii) for row in b.to_pylist())
    assert asked < 8 * sorted_places.num_rows
