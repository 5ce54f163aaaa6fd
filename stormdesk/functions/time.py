"""Strict timestamp parsing for feed text."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed times: YYYY-MM-DDTHH:MM:SS with an optional fraction, no zone.
FEED_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?\z"
# Weather reading dates: YYYY-MM-DDTHH:MM:SS, no fraction, no zone.
READING_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"


def _strict(c: Column, pattern: str) -> Column:
    # The pattern fixes the layout; try_cast rejects impossible calendar times.
    return F.when(c.rlike(pattern), c.try_cast("timestamp_ntz"))


def parse_feed_timestamp(c: Column) -> Column:
    """Timestamp without zone, or NULL when the text is not a real feed time."""
    return _strict(c, FEED_TIMESTAMP_PATTERN)


def parse_reading_timestamp(c: Column) -> Column:
    """Timestamp without zone for a reading date, or NULL when malformed."""
    return _strict(c, READING_TIMESTAMP_PATTERN)


def microseconds(c: Column) -> Column:
    """A TIMESTAMP_NTZ as microseconds since 1970, without passing through any zone."""
    seconds = F.datediff(F.to_date(c), F.lit(dt.date(1970, 1, 1))) * F.lit(86_400).cast("long") + F.hour(c) * 3_600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")
