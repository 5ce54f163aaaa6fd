"""Typing of landed call records and unwrapping of weather API responses.

Both parsers split their input into a clean output and a reject output with a
reason, so bad feed rows are kept for inspection instead of failing a job or
vanishing.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormdesk.functions import empty_to_null, parse_feed_timestamp, parse_reading_timestamp
from stormdesk.schemas import WEATHER_RESPONSE

# Landed columns copied as they are into a typed call.
_COPIED = {"id", "cad_number", "source_file", "row_in_file"}
_TIMES = ("received_datetime", "close_datetime")


class Split(NamedTuple):
    """A clean output and the rows set aside with a `reason`."""

    rows: DataFrame
    rejects: DataFrame


def _typed_columns(raw: DataFrame) -> list:
    cols = []
    for name, dtype in raw.dtypes:
        c = F.col(name)
        if name == "landing_day":
            cols.append(c.alias("day"))
        elif name in _TIMES:
            cols.append(parse_feed_timestamp(c).alias(name))
        elif name == "sensitive_call":
            # Only the exact text 'True' marks a sensitive call.
            cols.append(F.coalesce(c == F.lit("True"), F.lit(False)).alias(name))
        elif name in _COPIED or dtype != "string":
            cols.append(c)
        else:
            cols.append(empty_to_null(c).alias(name))
    return cols


def parse_call_records(raw: DataFrame) -> Split:
    """Type landed call records.

    received_datetime and close_datetime become TIMESTAMP_NTZ (a bad close time
    is NULL), sensitive_call becomes a boolean, empty text becomes NULL and
    landing_day becomes `day`.  Rows whose received time does not parse go to
    the rejects with the raw row and a reason.  Repeated rows stay.
    """
    received = parse_feed_timestamp(F.col("received_datetime"))
    marked = raw.withColumn("_received_ok", received.isNotNull())
    rows = marked.where(F.col("_received_ok")).drop("_received_ok").select(_typed_columns(raw))
    reason = (
        F.when(F.col("received_datetime").isNull(), F.lit("received_datetime is null"))
        .when(F.col("received_datetime") == "", F.lit("received_datetime is empty"))
        .otherwise(F.lit("received_datetime is not a YYYY-MM-DDTHH:MM:SS time"))
    )
    rejects = (
        marked.where(~F.col("_received_ok")).drop("_received_ok").withColumn("reason", reason)
    )
    return Split(rows, rejects)


def _usable() -> Column:
    """Whether the response succeeded with one complete JSON object as its body."""
    return F.coalesce((F.col("http_status") == 200) & _is_one_object(), F.lit(False))


def _is_one_object() -> Column:
    # A JSON function reads one value and ignores what follows it; in brackets, text after the object shows.
    alone = F.json_array_length(F.concat(F.lit("["), F.col("content"), F.lit("]"))) == 1
    return F.json_object_keys("content").isNotNull() & F.coalesce(alone, F.lit(False))


def usable_responses(drops: DataFrame) -> Split:
    """Responses with status 200 and a complete JSON object body, parsed.

    `rows` keeps the response columns plus `results`, the parsed reading list
    (NULL when the body has none).  Failed or broken responses are rejects.
    """
    results = F.from_json("content", WEATHER_RESPONSE).getField("results")
    # Filters on the readings cannot move below the explode, where they would parse each body again.
    rows = drops.where(_usable()).select("*", F.explode(F.array(results)).alias("results"))
    reason = F.when(F.col("http_status") != 200, F.concat(F.lit("http status "), F.col("http_status"))).when(
        ~_is_one_object(), F.lit("body is not one complete JSON object")
    )
    rejects = drops.where(~_usable()).select("drop_id", "landing_day", "path", reason.alias("reason"))
    return Split(rows, rejects)


def parse_weather_drops(drops: DataFrame) -> Split:
    """One row per reading of every usable response, with its 0-based `pos`.

    date_text is the reading's date as sent; date is that text parsed strictly,
    or NULL.  A response sent twice yields its readings twice, under its own
    drop_id.
    """
    responses = usable_responses(drops)
    readings = responses.rows.select(
        "drop_id",
        "landing_day",
        "request_start",
        "fetched_at",
        F.posexplode("results").alias("pos", "r"),
    ).select(
        "drop_id",
        F.col("pos").cast("int").alias("pos"),
        "landing_day",
        "request_start",
        "fetched_at",
        F.col("r.date").alias("date_text"),
        parse_reading_timestamp(F.col("r.date")).alias("date"),
        F.col("r.datatype").alias("datatype"),
        F.col("r.station").alias("station"),
        F.col("r.attributes").alias("attributes"),
        F.col("r.value").alias("value"),
    )
    return Split(readings, responses.rejects)
