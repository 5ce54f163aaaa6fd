"""Neighbourhoods of calls: the nearest known one where the feed names none, and types that exceed their share."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormdesk.functions import canonical_type, coordinates
from stormdesk.sources import store

# Known points that a cell of the finest grid may hold.
CELL_POINTS = 16
# Each grid halves the cells of the one before this many times.
_HALVINGS = 2
_UNITS = 10**9  # of the coordinates' last decimal


def nearest_names(asked: DataFrame, known: DataFrame, cell_points: int = CELL_POINTS) -> DataFrame:
    """The name of the nearest known point for each asked one, as (x, y, name, distance).

    `asked` has distinct points (x, y), `known` distinct points with a name;
    both are read several times, so they should be stored. Of equally near
    points, the alphabetically first name counts. However far the nearest
    point is, it is found.

    Asked and known points are laid on ever finer grids. From grid to grid,
    each asked cell keeps only the known cells that may hold a nearest point:
    those closer than the farthest corner of some other one. Points are
    compared in the last grid only, so the work grows with the number of
    points, not with its square.
    """
    both = asked.select("x", "y").unionByName(known.select("x", "y"))
    box = both.agg(F.min("x").alias("x"), F.min("y").alias("y"), F.max("x").alias("x2"), F.max("y").alias("y2")).first()
    count = known.count()
    if not count:
        return asked.select("x", "y", F.lit(None).cast("string").alias("name"), F.lit(None).cast("double").alias("distance"))
    bits = int(max(box.x2 - box.x, box.y2 - box.y) * _UNITS).bit_length()

    def cells(points: DataFrame, depth: int, prefix: str) -> DataFrame:
        def cell(axis: str) -> Column:
            units = ((F.col(axis) - F.lit(box[axis])) * _UNITS).cast("long")
            return F.shiftright(units, max(bits - depth, 0)).alias(prefix + axis)

        return points.select("*", cell("x"), cell("y"))

    # Fewer halvings than these cannot spread the points thinly enough.
    depth = max(0, math.ceil(math.log(count / cell_points, 4)))
    while depth < bits and cells(known, depth, "k").groupBy("kx", "ky").count().agg(F.max("count")).first()[0] > cell_points:
        depth += _HALVINGS
    around = Window.partitionBy("ax", "ay")
    pairs = asked.sparkSession.sql("SELECT 0L AS ax, 0L AS ay, 0L AS kx, 0L AS ky")
    done = 0
    while done < depth:
        step = min(_HALVINGS, depth - done)
        done += step
        for points, p in ((asked, "a"), (known, "k")):
            finer = cells(points, done, p).select(p + "x", p + "y").distinct()
            up = [F.shiftright(p + axis, step).alias("up_" + axis) for axis in "xy"]
            coarser = pairs.withColumnsRenamed({p + "x": "up_x", p + "y": "up_y"})
            pairs = coarser.join(finer.select("*", *up), ["up_x", "up_y"]).drop("up_x", "up_y")
        dx, dy = F.abs(F.col("ax") - F.col("kx")).cast("double"), F.abs(F.col("ay") - F.col("ky")).cast("double")
        least = F.greatest(dx - 1, F.lit(0)) ** 2 + F.greatest(dy - 1, F.lit(0)) ** 2
        most = (dx + 1) ** 2 + (dy + 1) ** 2
        # The bound is a little wider than needed, so that rounding loses no cell.
        pairs = pairs.withColumns({"least": least, "bound": F.min(most).over(around)}).where("least <= bound * 1.000001")
        pairs = pairs.select("ax", "ay", "kx", "ky")
    there = cells(known, depth, "k").withColumnsRenamed({"x": "to_x", "y": "to_y"})
    near = cells(asked, depth, "a").join(pairs, ["ax", "ay"]).join(there, ["kx", "ky"])
    dx, dy = ((F.col(axis) - F.col("to_" + axis)).cast("decimal(18,9)") for axis in "xy")
    best = near.groupBy("x", "y").agg(F.min(F.struct((dx * dx + dy * dy).alias("square"), "name")).alias("best"))
    return best.select("x", "y", "best.name", F.sqrt(F.col("best.square").cast("double")).alias("distance"))


def fill_missing_neighborhoods(calls: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Add `neighborhood`, its `source` and the `distance` to where it was taken from.

    A call's own neighbourhood counts if the list has it, whatever its case
    and spacing ('given'). Other calls take that of the nearest such call
    ('nearest'); without a point of their own, or if no call has both, they
    get none ('none').
    """
    names = neighborhoods.groupBy(canonical_type(F.col("name")).alias("_key")).agg(F.min("name").alias("neighborhood"))
    x, y = coordinates(F.col("intersection_point"))
    placed = calls.withColumns({"x": x, "y": y, "_key": canonical_type(F.col("analysis_neighborhood"))})
    placed = store.write_version(placed.join(names, "_key", "left").drop("_key"), calls.sparkSession, "placed_calls", by_day=False)
    is_known, has_point = F.col("neighborhood").isNotNull(), F.col("x").isNotNull() & F.col("y").isNotNull()
    known = placed.where(is_known & has_point).groupBy("x", "y").agg(F.min("neighborhood").alias("name"))
    asked = placed.where(~is_known & has_point).select("x", "y").distinct()
    known, asked = (store.write_version(p, calls.sparkSession, "points", by_day=False) for p in (known, asked))
    given = placed.where(is_known).withColumns({"source": F.lit("given"), "distance": F.lit(None).cast("double")})
    found = placed.where(~is_known).drop("neighborhood").join(nearest_names(asked, known), ["x", "y"], "left")
    source = F.when(F.col("name").isNotNull(), "nearest").otherwise("none")
    filled = found.withColumn("source", source).withColumnRenamed("name", "neighborhood")
    return given.unionByName(filled).drop("x", "y")


def neighborhood_excess_by_type(filled: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Calls of each type in each neighbourhood, beside those its share of all residents would suggest.

    `filled` are calls with their `neighborhood`; those without one are left
    out. Calls without a type form a type of their own.
    """
    counts = (
        filled.where(F.col("neighborhood").isNotNull())
        .groupBy("neighborhood", canonical_type(F.col("call_type_original_desc")).alias("call_type"))
        .agg(F.count("*").alias("calls"))
    )
    # One row a type, with its calls by neighbourhood; the list of neighbourhoods is short.
    types = counts.groupBy("call_type").agg(
        F.sum("calls").alias("all_calls"), F.map_from_entries(F.collect_list(F.struct("neighborhood", "calls"))).alias("by_name")
    )
    shares = neighborhoods.select(
        "nbhd_id", "name", (F.col("population") / F.sum("population").over(Window.partitionBy())).alias("share")
    )
    # The report has a row for every type and neighbourhood, also where there are no calls.
    pairs = types.crossJoin(F.broadcast(shares))
    calls, expected = F.coalesce(F.try_element_at("by_name", "name"), F.lit(0)).cast("long"), F.col("all_calls") * F.col("share")
    return pairs.select(
        "nbhd_id", "name", "call_type", calls.alias("calls"), expected.alias("expected"), (calls - expected).alias("excess")
    )
