"""Incident groups: call ids linked through shared dispatch numbers.

Connected components of the bipartite id / dispatch-number graph, by min-label
propagation: every id starts with itself as label, each dispatch number takes
the smallest label of its ids, each id the smallest label of its numbers, until
no label changes.  Every step is a join and a grouped min (combined map-side),
and each round's labels are written to the shared workspace and read back, so
lineage stays short and a lost executor recomputes one round, not the whole
history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormdesk.sources.store import fresh_path, remove_own_folder, write_version


def id_cad_links(raw_calls: DataFrame) -> DataFrame:
    """Distinct (id, cad_number) links over all landed versions."""
    return raw_calls.select("id", "cad_number").where(F.col("id").isNotNull()).distinct()


def _round(links: DataFrame, labels: DataFrame) -> DataFrame:
    """One round: labels flow id -> number -> id, then each id also takes its
    label's own label (pointer jumping), so a long chain of shared numbers
    settles in a number of rounds logarithmic in its length."""
    cad_labels = links.join(labels, "id").groupBy("cad_number").agg(F.min("label").alias("label"))
    via_cads = links.join(cad_labels, "cad_number").groupBy("id").agg(F.min("label").alias("cand"))
    stepped = labels.join(via_cads, "id", "left").select(
        "id", F.least("label", F.coalesce("cand", "label")).alias("label")
    )
    jumps = stepped.select(F.col("id").alias("label"), F.col("label").alias("jump"))
    return stepped.join(jumps, "label", "left").select(
        "id", F.least("label", F.coalesce("jump", "label")).alias("label")
    )


def incident_groups(raw_calls: DataFrame) -> DataFrame:
    """One row per distinct id: group_id (smallest id of its group, as text),
    group_size (distinct ids) and cad_count (distinct dispatch numbers).

    A link whose id carries no other number and whose number no other id is a
    group on its own; only the remaining links, usually a small share, go
    through the label rounds.
    """
    spark = raw_calls.sparkSession
    links = write_version(id_cad_links(raw_calls), spark, "incident_links")
    id_deg = links.groupBy("id").agg(F.count("*").alias("_id_links"))
    cad_deg = links.groupBy("cad_number").agg(F.count("*").alias("_cad_links"))
    degrees = links.join(id_deg, "id").join(cad_deg, "cad_number")
    alone = (F.col("_id_links") == 1) & (F.col("_cad_links") == 1)
    singles = degrees.where(alone).select(
        "id", F.col("id").alias("group_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(1).cast("long").alias("cad_count"),
    )
    linked = write_version(degrees.where(~alone).select("id", "cad_number"), spark, "incident_links")
    return _propagate(linked).unionByName(singles)


def _propagate(links: DataFrame) -> DataFrame:
    spark = links.sparkSession
    labels = links.select("id").distinct().withColumn("label", F.col("id"))
    written: str | None = None
    while True:
        path = fresh_path(spark, "incident_labels")
        _round(links, labels).write.parquet(path)
        nxt = spark.read.parquet(path)
        changed = nxt.join(labels.withColumnRenamed("label", "old"), "id").where(
            F.col("label") != F.col("old")
        )
        settled = changed.isEmpty()
        if written is not None:
            # The previous round's labels are no longer read by anything.
            remove_own_folder(spark, written)
        labels, written = nxt, path
        if settled:
            break
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    cads = (
        links.join(labels, "id")
        .select("label", "cad_number")
        .distinct()
        .groupBy("label")
        .agg(F.count("*").alias("cad_count"))
    )
    return (
        labels.join(sizes, "label")
        .join(cads, "label")
        .select("id", F.col("label").alias("group_id"), "group_size", "cad_count")
    )
