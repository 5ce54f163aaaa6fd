"""Daily precipitation reading lists built from landed weather responses.

For a day D, every station's latest usable response that asked from D, and
whose reading dates all parse, is chosen; its readings dated on D of one data
type form the day's list, ordered by station and then response position.
A day whose chosen responses hold no such reading gets an empty list; a day
without any chosen response gets no row, so its calls wait for weather.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormdesk.functions import parse_reading_timestamp
from stormdesk.operators.parse import usable_responses

_READING_FIELDS = ("datatype", "station", "attributes", "value")


def _all_dates_parse(results: Column) -> Column:
    check = F.forall(results, lambda r: parse_reading_timestamp(r.getField("date")).isNotNull())
    return F.coalesce(check, F.lit(True))


def _typed_results(results: Column) -> Column:
    """The response's readings with parsed dates and their positions."""
    return F.transform(
        F.coalesce(results, F.array()),
        lambda r, i: F.struct(
            r.getField("station").alias("station"),
            i.alias("pos"),
            F.struct(
                parse_reading_timestamp(r.getField("date")).alias("date"),
                *[r.getField(f).alias(f) for f in _READING_FIELDS],
            ).alias("reading"),
        ),
    )


def candidate_responses(drops: DataFrame) -> DataFrame:
    """Raw responses a daily ingest may use: usable, every reading date parses."""
    parsed = usable_responses(drops).rows
    return parsed.where(_all_dates_parse(F.col("results"))).select(*drops.columns)


def latest_candidates(drops: DataFrame) -> DataFrame:
    """Raw rows of the candidate each (request_start, file_name) would choose.

    Keeping only these rows loses nothing for the daily lists, so a stream can
    keep them as its state and fold new responses in with the same rule.
    """
    cands = candidate_responses(drops)
    others = [c for c in cands.columns if c not in ("request_start", "file_name")]
    picked = cands.groupBy("request_start", "file_name").agg(
        F.max_by(F.struct(*others), F.struct("fetched_at", "drop_id")).alias("_r")
    )
    return picked.select("request_start", "file_name", "_r.*").select(*drops.columns)


def chosen_responses(drops: DataFrame, datatype: str | None = None) -> DataFrame:
    """Per request day and file name, the response a daily ingest would use.

    Candidates are usable responses whose reading dates all parse; the latest
    fetched_at wins, ties to the larger drop_id.  Returns request_start,
    file_name, drop_id and `readings`, an array of (station, pos, reading).
    With a `datatype`, only its readings of the request day are kept, so the
    others are not shuffled.  The choice is an aggregate with map-side partial
    aggregation, so a station that sent many responses does not pile up in one task.
    """
    candidates = usable_responses(drops).rows.where(_all_dates_parse(F.col("results")))
    readings = _typed_results(F.col("results"))
    if datatype is not None:
        readings = _readings_of_day(readings, F.col("request_start"), datatype)
    return (
        candidates.groupBy("request_start", "file_name")
        .agg(
            F.max_by(
                F.struct(F.col("drop_id"), readings.alias("readings")),
                F.struct("fetched_at", "drop_id"),
            ).alias("chosen")
        )
        .select("request_start", "file_name", "chosen.drop_id", "chosen.readings")
    )


def _readings_of_day(readings: Column, day: Column, datatype: str) -> Column:
    return F.filter(
        readings,
        lambda x: (F.to_date(x.getField("reading").getField("date")) == day)
        & (x.getField("reading").getField("datatype") == F.lit(datatype)),
    )


def daily_weather(
    drops: DataFrame,
    datatype: str = "PRCP",
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
) -> DataFrame:
    """One row per day with a chosen response: `day` and its ordered `weather`.

    Days outside [first_day, last_day] are left out; a bound that is None keeps all.
    """
    chosen = chosen_responses(drops, datatype)
    if first_day is not None:
        chosen = chosen.where(F.col("request_start") >= F.lit(first_day))
    if last_day is not None:
        chosen = chosen.where(F.col("request_start") <= F.lit(last_day))
    return chosen.groupBy(F.col("request_start").alias("day")).agg(
        F.transform(
            F.sort_array(F.flatten(F.collect_list("readings"))),
            lambda x: x.getField("reading"),
        ).alias("weather")
    )


def weather_for_day(drops: DataFrame, day: dt.date, datatype: str = "PRCP") -> DataFrame:
    """The reading list of one day, or no row when no response can be used.

    Only responses asking from `day` are scanned, so the request_start filter
    reaches the Parquet scan.
    """
    one_day = drops.where(F.col("request_start") == F.lit(day))
    return daily_weather(one_day, datatype)
