"""Catch-up ingest over a range of run dates in one job per table.

Run date r lands the calls received on r-1 and the readings requested for
r-3.  Instead of one job per run date, all days of the range are computed in
one plan and written with dynamic partition overwrite, which replaces exactly
the day folders that receive rows.  Days of the range that found no calls are
then overwritten empty, so a rerun never keeps stale rows.  Every step writes
whole day folders, so reruns in any order end in the same state, and days
outside the range are never touched.  Runs in parallel take turns: two that
replaced the same folder at once would leave one inside the other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormdesk.operators import ingest
from stormdesk.operators.weather import daily_weather
from stormdesk.sources import landing as landing_io
from stormdesk.sources import store, tables


def run_dates(first_run: dt.date, last_run: dt.date) -> list[dt.date]:
    return [first_run + dt.timedelta(days=i) for i in range((last_run - first_run).days + 1)]


def land_calls(feed: DataFrame, days: list[dt.date], root: str) -> None:
    """Replace the call folders of `days` with the feed records received on them."""
    wanted = [d.isoformat() for d in days]
    prefix = F.substring("received_datetime", 1, 10)
    rows = feed.where(prefix.isin(wanted)).withColumn("day", prefix.cast("date"))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**landing_io.CSV_WRITE_OPTIONS)
        .partitionBy("day")
        .csv(root)
    )
    found = {r["day"] for r in rows.select("day").distinct().collect()}
    empty = feed.sparkSession.createDataFrame([], feed.schema)
    for d in days:
        if d not in found:
            landing_io.write_calls_day(empty, root, d)


def land_weather(drops: DataFrame, days: list[dt.date], root: str, datatype: str = "PRCP") -> None:
    """Replace the reading-list folders of `days` that have a usable response."""
    lists = daily_weather(
        drops.where(F.col("request_start").isin(days)), datatype, first_day=None, last_day=None
    )
    (
        lists.select("day", F.to_json("weather").alias("value"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .text(root)
    )


def backfill(
    spark: SparkSession,
    tables_dir: str,
    first_run: dt.date,
    last_run: dt.date,
    calls_root: str | None = None,
    weather_root: str | None = None,
) -> DataFrame:
    """Run the daily ingest for every run date in [first_run, last_run].

    Returns the landed call rows of the range's call days.
    """
    runs = run_dates(first_run, last_run)
    call_days = [ingest.calls_day(r) for r in runs]
    weather_days = [ingest.readings_day(r) for r in runs]
    calls_root = calls_root or store.fresh_path(spark, "landed_calls")
    weather_root = weather_root or store.fresh_path(spark, "landed_weather")
    with store.only_writer(spark, calls_root):
        land_calls(tables.dispatch_calls(spark, tables_dir), call_days, calls_root)
    with store.only_writer(spark, weather_root):
        land_weather(tables.weather_drops(spark, tables_dir), weather_days, weather_root)
    landed = landing_io.read_landed_calls(spark, calls_root, call_days)
    return landed.select(
        "id", "cad_number", "received_datetime", "source_file",
        "row_in_file", "day",
    )
