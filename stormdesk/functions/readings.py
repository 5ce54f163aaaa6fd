"""Lists of weather readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def without_values(weather: Column, values: Column) -> Column:
    """A reading list without the readings that have one of `values`.

    A NULL reading value never equals another, so it stays.
    """
    return F.filter(
        weather,
        lambda r: r.getField("value").isNull()
        | ~F.coalesce(F.array_contains(values, r.getField("value")), F.lit(False)),
    )
