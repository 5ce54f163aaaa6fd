"""A summary of the stored documents by folder day, and queries that read it instead of the documents.

The summary has one row for each folder day, received date and original type,
so it stays small however many calls there are. A change of some days needs
only their rows counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormdesk.operators import documents
from stormdesk.sources.store import among, days_of


def summarise_days(docs: DataFrame) -> DataFrame:
    """Documents and their highest reading per folder day, received date (text) and original type."""
    return docs.groupBy("day", F.date_format("received_datetime", "yyyy-MM-dd").alias("received_date"), "call_type_original_desc").agg(
        F.count("*").alias("count"), F.max(F.array_max(F.col("weather.value"))).alias("max_weather_val")
    )


def daily_call_type_weather(summary: DataFrame) -> DataFrame:
    """The same rows as `documents.daily_call_type_weather`, from the summary."""
    return (
        summary.groupBy("received_date", "call_type_original_desc")
        .agg(F.sum("count").alias("count"), F.max("max_weather_val").alias("max_weather_val"))
        .select("max_weather_val", "received_date", "call_type_original_desc", "count")
        .orderBy(F.desc("count"), F.asc("received_date"), F.asc_nulls_first("call_type_original_desc"))
    )


def latest_calls(docs: DataFrame, summary: DataFrame, n: int = 10) -> DataFrame:
    """The same rows as `documents.latest_calls`, from the few day folders that can hold them.

    The newest received dates that have `n` calls between them bound the
    result: no older call can be in it. The summary tells which folders hold
    calls of these dates, late landings included.
    """
    dates = summary.where("received_date is not null").groupBy("received_date").agg(F.sum("count").alias("count"))
    found, bound = 0, None
    for row in dates.orderBy(F.desc("received_date")).limit(n).collect():
        found, bound = found + row["count"], row.received_date
        if found >= n:
            break
    if found >= n > 0:
        days = days_of(summary.where(F.col("received_date") >= bound))
        docs = docs.where(among(days) & (F.col("received_datetime") >= F.lit(bound).cast("timestamp_ntz")))
    return documents.latest_calls(docs, n)


def calls_by_type_and_weather(docs: DataFrame, summary: DataFrame, pattern: str, limit: float) -> DataFrame:
    """The same rows as `documents.calls_by_type_and_weather`; folders without such a reading are not read."""
    wet = summary.groupBy("day").agg(F.max("max_weather_val").alias("most")).where(F.col("most") >= float(limit))
    return documents.calls_by_type_and_weather(docs.where(among(days_of(wet))), pattern, limit)
