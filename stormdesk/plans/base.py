"""Shared inputs of the jobs: typed calls, daily weather and the document store."""

from __future__ import annotations

import datetime as dt
import hashlib
import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormdesk.operators.enrich import day_periods, new_calls
from stormdesk.operators.parse import parse_call_records
from stormdesk.operators.weather import daily_weather
from stormdesk.plans import live
from stormdesk.sources import landing, store, tables

# A first load stores this many calls at once, or more if it would need over MOST_PERIODS periods.
CALLS_PER_PERIOD = 1_000_000
MOST_PERIODS = 8


def typed_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed call records of the folder; unparseable rows are left out."""
    return parse_call_records(tables.dispatch_calls(spark, tables_dir)).rows


def daily_weather_rows(spark: SparkSession, tables_dir: str, datatype: str = "PRCP") -> DataFrame:
    return daily_weather(tables.weather_drops(spark, tables_dir), datatype)


def store_path(spark: SparkSession, tables_dir: str) -> str:
    """The working document store of this application for a tables folder.

    Keyed by the application id too, so two applications sharing a workspace
    never append to the same store at once.  A long-lived store is loaded
    with `load_documents` at a path of the caller's choosing.
    """
    app = spark.sparkContext.applicationId
    key = hashlib.sha1(f"{app}|{tables_dir.rstrip('/')}".encode()).hexdigest()[:16]
    return f"{store.workspace(spark)}/stormdesk/documents/{key}"


def load_documents(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Enrich the folder's calls and append every id not yet stored at `path`.

    Returns the stored documents.  Loading again adds nothing.  A first load of
    many calls stores one period of days after the other, so that the disk never
    holds the shuffled rows of all; the next load completes one that was stopped.
    """
    calls = typed_calls(spark, tables_dir)
    with store.short_shuffles(spark):
        periods = day_periods(calls, CALLS_PER_PERIOD, MOST_PERIODS)
        return _add_documents(spark, calls, daily_weather_rows(spark, tables_dir), path, periods)


def load_day_folders(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Enrich the calls landed in `<root>/<date>/` folders and append every id not yet stored at `path`.

    A folder is complete with exactly two files: a CSV of calls and a JSON
    list of readings. Calls of other folders wait. If an id occurs repeatedly,
    the earliest folder wins, then the first row in its file. Call columns
    keep their text. Returns the stored documents; loading again adds nothing.
    """
    daily = landing.read_reading_lists(spark, root).join(landing.complete_days(spark, root), "day", "left_semi")
    calls = landing.read_dropped_calls(spark, root, "*.csv", line="row_in_file")
    with store.short_shuffles(spark):
        return _add_documents(spark, calls, daily, path)


def _add_documents(
    spark: SparkSession, calls: DataFrame, daily: DataFrame, path: str, periods: Sequence[tuple[dt.date, dt.date]] = ()
) -> DataFrame:
    stored = store.read_documents(spark, path)
    # Read twice below, so the readings are parsed once and their lists stored.
    daily = store.write_version(daily, spark, "daily_weather", by_day=False)
    if stored is not None:
        return live.append(spark, path, new_calls(calls, daily, stored), daily)
    docs = store.share_readings(new_calls(calls, daily, saved=len(periods) > 1), daily, path)
    parts = [docs.where(F.col("day").between(*p)) for p in periods] if len(periods) > 1 else [docs]
    for part in parts:
        store.append_documents(part, path)
    return store.read_documents(spark, path)


_OPENED: dict[tuple[int, str], DataFrame] = {}
# One load at a time per process: two concurrent loads of the same store
# would both append the same new documents.
_LOAD_LOCK = threading.Lock()


def documents(spark: SparkSession, tables_dir: str, load: bool = False) -> DataFrame:
    """The stored documents of a folder, loaded when first asked for, or again with `load`.

    Queries over documents read this stored table, as they would read the
    store in production, instead of re-enriching the feed for every query.
    The opened table is reused within the session, so its folder listing is
    done once. `load` stores what has landed since and opens the table anew.
    """
    path = store_path(spark, tables_dir)
    key = (id(spark), path)
    with _LOAD_LOCK:
        if load or key not in _OPENED:
            _OPENED[key] = load_documents(spark, tables_dir, path)
        return _OPENED[key]


def summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summary of the folder's stored documents."""
    documents(spark, tables_dir)
    with _LOAD_LOCK:
        return live.summary(spark, store_path(spark, tables_dir))
