"""Column expressions shared by the operators; all are built-in Spark functions."""
from stormdesk.functions.text import canonical_type, empty_to_null, fold_condition
from stormdesk.functions.time import microseconds, parse_feed_timestamp, parse_reading_timestamp

__all__ = [
    "canonical_type",
    "empty_to_null",
    "fold_condition",
    "microseconds",
    "parse_feed_timestamp",
    "parse_reading_timestamp",
]
