"""Cheap estimates over all landed records, with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormdesk.functions import canonical_type
from stormdesk.operators.reports import open_minutes

# HyperLogLog++ relative standard deviation: 1% keeps every neighbourhood's
# estimate well inside a 6% error, and small sets are counted almost exactly.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/1000 of the group size.
QUANTILE_ACCURACY = 1000
# Heavy-hitter cut between "must report" (1% of rows) and "must not" (0.9%).
FREQUENT_SHARE = 0.0095


def approx_distinct_cads_by_neighborhood(calls: DataFrame) -> DataFrame:
    """Estimated distinct dispatch numbers per neighbourhood (HyperLogLog++).

    Each task keeps one fixed-size sketch per neighbourhood; sketches merge
    after the shuffle, so a dominant neighbourhood costs no more memory.
    """
    return (
        calls.where(F.col("analysis_neighborhood").isNotNull())
        .groupBy("analysis_neighborhood")
        .agg(F.approx_count_distinct("cad_number", DISTINCT_RSD).alias("approx_cads"))
    )


def approx_resolution_quantiles(docs: DataFrame) -> DataFrame:
    """Per canonical type: closed calls, and approximate p50 and p90 minutes open."""
    q = F.percentile_approx("minutes", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        open_minutes(docs)
        .groupBy("call_type")
        .agg(F.count("*").alias("calls"), q.alias("_q"))
        .select(
            "call_type",
            "calls",
            F.col("_q")[0].alias("p50_minutes"),
            F.col("_q")[1].alias("p90_minutes"),
        )
    )


def approx_top_call_types(calls: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Canonical types holding more than `share` of all rows, with their counts.

    One pass: a hash aggregate per type (its state is one counter per type,
    combined map-side), then the total taken over that small per-type table.
    """
    per_type = calls.groupBy(canonical_type(F.col("call_type_original_desc")).alias("call_type")).agg(
        F.count("*").alias("approx_rows")
    )
    total = F.sum("approx_rows").over(Window.partitionBy())
    return (
        per_type.withColumn("_total", total)
        .where(F.col("call_type").isNotNull() & (F.col("approx_rows") > F.col("_total") * F.lit(share)))
        .select("call_type", "approx_rows")
    )
