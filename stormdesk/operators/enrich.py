"""Attaching each folder day's readings to its calls, and one document per id."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormdesk.sources import store

# Order in which versions of one call id are ranked: folder day, file, line.
VERSION_ORDER = ("day", "source_file", "row_in_file")
# Ids are told apart by this many groups at most, so the list of groups with repeated ids can be broadcast.
ID_GROUPS = 1 << 22


def _fail_on_null_id(calls: DataFrame) -> DataFrame:
    # Raised inside the plan, so the check costs no extra pass over the data.
    checked = F.when(
        F.col("id").isNull(), F.raise_error(F.lit("a call record without id cannot be stored"))
    ).otherwise(F.col("id"))
    return calls.withColumn("id", checked)


def pick_version(calls: DataFrame, last: bool = False, keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """One row per key (default: id): its first (or last) row by day,
    source_file, row_in_file.

    Written as a grouped min/max over a struct led by the ordering keys, so
    Spark combines map-side before the shuffle and a hot id with many versions
    is reduced in every task rather than gathered whole in one.
    """
    order = [c for c in VERSION_ORDER if c not in keys]
    others = [c for c in calls.columns if c not in VERSION_ORDER and c not in keys]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])
    agg = F.max(packed) if last else F.min(packed)
    picked = calls.groupBy(*keys).agg(agg.alias("_v"))
    return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in (*order, *others)]).select(
        calls.columns
    )


def first_versions(calls: DataFrame, saved: bool = False) -> DataFrame:
    """The same rows as `pick_version`, for calls of which most landed once.

    Only ids are shuffled to find the repeated ones. Then only calls that share
    a group with a repeated id are shuffled whole; the others stay where they are.
    With `saved`, the repeated ones are worked out once and stored, for results
    that are read in parts.
    """
    group = F.pmod(F.xxhash64("id"), F.lit(ID_GROUPS))
    repeated = calls.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(group.alias("_group")).distinct()
    if saved:
        repeated = store.write_version(repeated, calls.sparkSession, "repeated", by_day=False)
    grouped, repeated = calls.withColumn("_group", group), F.broadcast(repeated)
    once = grouped.join(repeated, "_group", "left_anti").select(calls.columns)
    picked = pick_version(grouped.join(repeated, "_group", "left_semi").select(calls.columns))
    if saved:
        picked = store.write_version(picked, calls.sparkSession, "first_versions", by_day=False)
    return once.unionByName(picked)


def day_periods(calls: DataFrame, rows: int, most: int) -> list[tuple[dt.date, dt.date]]:
    """First and last days of consecutive periods with about as many calls each.

    There are `most` at most, and fewer if they would have less than `rows` calls.
    """
    counts = calls.where("day is not null").groupBy("day").count().orderBy("day").collect()
    total = sum(r["count"] for r in counts)
    size = math.ceil(total / min(most, max(1, total // rows)))
    periods, before = {}, 0
    for r in counts:
        first, _ = periods.get(before // size, (r.day, r.day))
        periods[before // size] = (first, r.day)
        before += r["count"]
    return list(periods.values())


def days_with_weather(daily: DataFrame) -> DataFrame:
    """The distinct days of a daily-weather table.

    At most one row per calendar day, so the list is safe to broadcast.
    """
    return F.broadcast(daily.select("day").distinct())


def attach_daily_weather(calls: DataFrame, daily: DataFrame) -> DataFrame:
    """Inner equi-join of calls to their folder day's reading list.

    Each call gets the day's whole array, empty arrays included; calls of days
    without a daily row are dropped (they wait for weather).
    """
    return calls.join(daily.select("day", "weather"), "day", "inner")


def stored_ids(stored: DataFrame, ids: DataFrame) -> DataFrame:
    """Those of the `ids` that are stored.

    The stored ids are reduced to the given ones first. `ids` should be read
    from a saved table: Spark then knows its size, sends a small batch to the
    stored ids, and for a large one filters them before they are shuffled.
    """
    return stored.select(F.col("_id").alias("id")).join(ids, "id", "left_semi")


def new_documents(
    calls: DataFrame, daily: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Documents to add to a store, with their day's readings; see `new_calls`."""
    docs = attach_daily_weather(new_calls(calls, daily, stored), daily)
    return docs.select("_id", *[c for c in docs.columns if c != "_id"])


def new_calls(
    calls: DataFrame, daily: DataFrame, stored: DataFrame | None = None, saved: bool = False
) -> DataFrame:
    """Documents to add to a store, still without readings: enrichable calls, first version per id.

    Calls are restricted to days that have weather before ranking versions,
    so a later version of an id that lands on an enrichable day wins over an
    earlier one whose day still waits.  Ids already in `stored` are skipped,
    so loading again adds nothing.  `_id` copies `id`; a NULL id fails.
    For `saved` see `first_versions`; a NULL id then fails at once.
    """
    enrichable = _fail_on_null_id(calls).join(days_with_weather(daily), "day", "left_semi")
    firsts = first_versions(enrichable, saved)
    if stored is not None:
        # Saved ids have a size that Spark knows, so few new ones find their calls without a shuffle.
        landed = store.write_version(firsts.select("id"), firsts.sparkSession, "landed", by_day=False)
        missing = landed.join(stored_ids(stored, landed), "id", "left_anti")
        missing = store.write_version(missing, firsts.sparkSession, "missing", by_day=False)
        firsts = firsts.join(missing, "id", "left_semi").select(firsts.columns)
    return firsts.select(F.col("id").alias("_id"), *firsts.columns)


# Columns of a stored document in the order the queries report them.
DOCUMENT_COLUMNS = [
    "_id",
    "id",
    "cad_number",
    "received_datetime",
    "close_datetime",
    "call_type_original_desc",
    "call_type_final_desc",
    "sensitive_call",
    "analysis_neighborhood",
    "day",
    "weather",
]
