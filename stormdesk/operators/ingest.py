"""Daily ingest: the calls received on a day, the readings requested for a day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormdesk.operators.weather import weather_for_day


def calls_day(run_date: dt.date, lag: int = 1) -> dt.date:
    return run_date - dt.timedelta(days=lag)


def calls_on_day(feed: DataFrame, day: dt.date, cap: int | None = None) -> DataFrame:
    """Feed records whose received_datetime text starts with the day's ISO text.

    A cap, when given, first keeps the `cap` records with the smallest id text
    (then source_file, row_in_file), as a capped fetch would.  The result keeps
    the feed's text columns as they are, plus `day`.
    """
    rows = feed
    if cap is not None:
        rows = rows.orderBy("id", "source_file", "row_in_file").limit(cap)
    kept = rows.where(F.col("received_datetime").startswith(day.isoformat()))
    return kept.withColumn("day", F.lit(day))


def readings_day(run_date: dt.date, lag: int = 3) -> dt.date:
    return run_date - dt.timedelta(days=lag)


def weather_day(drops: DataFrame, run_date: dt.date, lag: int = 3, datatype: str = "PRCP") -> DataFrame:
    """The reading list the weather ingest of `run_date` writes, or no row."""
    return weather_for_day(drops, readings_day(run_date, lag), datatype)
