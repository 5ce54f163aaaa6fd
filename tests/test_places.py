"""Filling in missing neighbourhoods from the nearest call."""

from __future__ import annotations

import math
import random
from decimal import Decimal

from stormdesk.operators import places

CALLS = "id string, analysis_neighborhood string, intersection_point string, call_type_original_desc string"
NAMES = "nbhd_id long, name string, population long"


def _point(x, y):
    return f"POINT ({x} {y})"


def test_the_nearest_known_call_gives_the_neighborhood(spark):
    # Made-up points: a dense centre, a few far away, some on a line, and many ties on whole numbers.
    rng = random.Random(3)
    centre = [(Decimal(rng.randint(0, 400)) / 10**6, Decimal(rng.randint(0, 400)) / 10**6) for _ in range(300)]
    far = [(Decimal(rng.randint(-9000, 9000)), Decimal(rng.randint(-9000, 9000))) for _ in range(60)]
    line = [(Decimal(k % 12), Decimal(k // 12 % 3)) for k in range(80)]
    rows = []
    for k, (x, y) in enumerate([*centre, *far, *line]):
        rows.append((str(k), rng.choice(["North", " north\u00a0 ", "SOUTH", None, "elsewhere", ""]), _point(x, y), "A"))
    rows += [("none", None, None, "A"), ("bad", "x", "POINT (1)", "A"), ("placeless", "south", None, "A")]
    names = spark.createDataFrame([(1, "North", 10), (2, "South", 30)], NAMES)
    found = places.fill_missing_neighborhoods(spark.createDataFrame(rows, CALLS), names).collect()

    own = {r[0]: {"north": "North", "south": "South"}.get((r[1] or "").replace("\u00a0", " ").strip().lower()) for r in rows}
    at = {r[0]: tuple(map(Decimal, r[2][7:-1].split())) for r in rows if r[2] and r[2].count(" ") == 2}
    assert len(found) == len(rows)
    for row in found:
        if own[row.id]:
            expected = (own[row.id], "given", None)
        elif row.id in at:
            x, y = at[row.id]
            square, name = min(((x - at[k][0]) ** 2 + (y - at[k][1]) ** 2, own[k]) for k in at if own[k])
            expected = (name, "nearest", math.sqrt(square))
        else:
            expected = (None, "none", None)
        assert (row.neighborhood, row.source) == expected[:2]
        assert row.distance == expected[2] or math.isclose(row.distance, expected[2], rel_tol=1e-12)


def test_without_known_calls_nothing_is_filled(spark):
    names = spark.createDataFrame([(1, "North", 10)], NAMES)
    calls = spark.createDataFrame([("1", None, "POINT (1 2)", "A")], CALLS)
    assert [tuple(r)[-3:] for r in places.fill_missing_neighborhoods(calls, names).collect()] == [(None, "none", None)]
    assert places.fill_missing_neighborhoods(calls.limit(0), names).count() == 0


def test_excess_is_measured_against_residents(spark):
    names = spark.createDataFrame([(1, "North", 10), (2, "South", 30)], NAMES)
    calls = [("North", "Noise"), ("North", " NOISE"), ("South", "noise"), ("South", None), (None, "theft")]
    found = places.neighborhood_excess_by_type(
        spark.createDataFrame(calls, "neighborhood string, call_type_original_desc string"), names
    ).collect()
    assert sorted((r.call_type or "", r.name, r.calls, r.expected, r.excess) for r in found) == [
        ("", "North", 0, 0.25, -0.25), ("", "South", 1, 0.75, 0.25),
        ("NOISE", "North", 2, 0.75, 1.25), ("NOISE", "South", 1, 2.25, -1.25),
    ]
