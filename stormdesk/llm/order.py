"""Number all rows of a table in one order without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormdesk.llm.frames import saved

# monotonically_increasing_id() counts the rows of a partition in its lower bits.
_ROW_BITS = 33


def numbered(rows: DataFrame, *order: str, place: str = "place", part: str = "part") -> DataFrame:
    """Add `place`, each row's number from 0 in the order of the columns `order`, and `part`, its share of the rows.

    Nulls come first, and rows that are equal in all these columns stand in
    any order. The rows are saved, so that finding the ranges does not make
    them twice, dealt over the tasks by ranges of the order, and saved again;
    a row's number is then its place in its range plus the sizes of the
    ranges before. There is one size for each task, so their table is small.
    The rows should carry only what the order and the caller need.
    """
    rows = saved(rows.withColumn("_tie", F.monotonically_increasing_id()))
    ranged = rows.repartitionByRange(*order, "_tie").sortWithinPartitions(*order, "_tie").drop("_tie")
    held = saved(ranged.withColumn("_at", F.monotonically_increasing_id()))
    held = held.withColumn(part, F.shiftright("_at", _ROW_BITS))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sizes = held.groupBy(part).agg(F.count("*").alias("_size"))
    first = sizes.select(part, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_first"))
    row = F.col("_at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return held.join(F.broadcast(first), part).withColumn(place, F.col("_first") + row).drop("_first", "_at")
