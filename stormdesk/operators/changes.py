"""Changes to the stored documents: inserts, updates, reading removals,
deletions, the amendment queue and the latest-version table.

Each returns the table after the change; `plans.live` saves it in the store.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stormdesk.functions import parse_feed_timestamp
from stormdesk.functions.readings import without_values
from stormdesk.operators.documents import Condition, as_condition
from stormdesk.operators.enrich import pick_version, stored_ids


class RejectedChange(ValueError):
    """A change that would break the one-document-per-_id rule."""


def _check_new_ids(docs: DataFrame, batch: DataFrame) -> None:
    """Raise when a batch `_id` is NULL, repeated in the batch, or already stored.

    The batch is small beside the store, so the stored keys are reduced to
    those of the batch first; only the three counts reach the driver.
    """
    keys = batch.groupBy(F.col("_id").alias("id")).agg(F.count("*").alias("n"))
    stored = stored_ids(docs, batch.select(F.col("_id").alias("id"))).distinct().withColumn("stored", F.lit(True))
    checked = keys.join(stored, "id", "left").agg(
        F.count_if(F.col("id").isNull()).alias("nulls"),
        F.count_if(F.col("n") > 1).alias("repeats"),
        F.count_if("stored").alias("stored"),
    )
    row = checked.first()
    if row["nulls"] or row["repeats"] or row["stored"]:
        raise RejectedChange(
            f"batch rejected: {row['nulls']} null _id, {row['repeats']} repeated _id, "
            f"{row['stored']} _id already stored"
        )


def _align_batch(docs: DataFrame, batch: DataFrame) -> DataFrame:
    """Cast batch columns that the table has to the table's types."""
    types = dict(docs.dtypes)
    schema = {f.name: f.dataType for f in docs.schema.fields}
    cols = []
    for name, dtype in batch.dtypes:
        if name in types and types[name] != dtype:
            cols.append(F.col(name).cast(schema[name]).alias(name))
        else:
            cols.append(F.col(name))
    return batch.select(*cols)


def new_documents(docs: DataFrame, batch: DataFrame) -> DataFrame:
    """The batch in the types of the stored documents, ready to be appended to them.

    A NULL, repeated or already stored `_id` rejects the batch.
    """
    _check_new_ids(docs, batch)
    return _align_batch(docs, batch)


def insert_documents(docs: DataFrame, batch: DataFrame) -> DataFrame:
    """All stored documents plus every batch document, matched by column name.

    New columns are added (NULL for old documents); missing ones are NULL for
    new documents.  See `new_documents` for the ids.
    """
    return docs.unionByName(new_documents(docs, batch), allowMissingColumns=True)


def insert_document(docs: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add one document built from `values`; see `insert_documents`."""
    return insert_documents(docs, one_document(docs, values))


def one_document(docs: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """One document built from `values`, in the types of the stored ones."""
    schema = {f.name: f.dataType for f in docs.schema.fields}
    fields = [StructField(n, schema.get(n, StringType())) for n in values]
    return docs.sparkSession.createDataFrame([tuple(values.values())], StructType(fields))


def update_documents(
    docs: DataFrame, cond: Condition, assignments: Mapping[str, Column | str | None]
) -> DataFrame:
    """Set columns of every document where `cond` holds; nothing is inserted.

    All new values are computed from the values before the update (one
    projection); None unsets a column.  Assigning `_id` is refused.
    """
    if "_id" in assignments:
        raise RejectedChange("_id cannot be changed")
    hit = as_condition(cond)
    types = {f.name: f.dataType for f in docs.schema.fields}
    new = {}
    for name, value in assignments.items():
        v = F.lit(None) if value is None else (F.expr(value) if isinstance(value, str) else value)
        if name in types:
            new[name] = F.when(hit, v.cast(types[name])).otherwise(F.col(name))
        else:
            new[name] = F.when(hit, v)
    return docs.withColumns(new)


def remove_weather_readings(docs: DataFrame, cad: str, value: float) -> DataFrame:
    """For documents with this dispatch number, drop every reading of `value`.

    Other readings, NULL-valued ones included, keep their order; applying it
    twice equals applying it once.
    """
    hit = F.coalesce(F.col("cad_number") == F.lit(cad), F.lit(False))
    pulled = F.array(F.lit(float(value)))
    return docs.withColumn(
        "weather", F.when(hit, without_values(F.col("weather"), pulled)).otherwise(F.col("weather"))
    )


def delete_documents(docs: DataFrame, cond: Condition) -> DataFrame:
    """Documents for which `cond` is false or NULL."""
    return docs.where(~as_condition(cond))


def upsert_latest_versions(current: DataFrame | None, calls: DataFrame) -> DataFrame:
    """Merge typed call rows into a latest-version table: one row per id.

    A row replaces the stored one only if it comes later by day, source_file,
    row_in_file, so merging days one by one, all at once, or again, gives the
    same table.
    """
    rows = calls if current is None else current.unionByName(calls.select(current.columns))
    return pick_version(rows, last=True)


def refresh_versions(docs: DataFrame, latest: DataFrame) -> DataFrame:
    """Documents with the call columns of their call's latest landed version, NULLs included.

    `latest` has one row per id (see `upsert_latest_versions`). `_id`, `day`
    and `weather` stay: the readings belong to the day of the stored version.
    """
    kept = ("_id", "id", "day", "weather")
    taken = [c for c in docs.columns if c in latest.columns and c not in kept]
    newer = latest.select("id", F.struct(*taken).alias("_latest"))
    new = {c: F.when(F.col("_latest").isNotNull(), F.col(f"_latest.{c}")).otherwise(F.col(c)) for c in taken}
    return docs.join(newer, "id", "left").withColumns(new).select(*docs.columns)


def outdated(docs: DataFrame, latest: DataFrame) -> DataFrame:
    """Documents whose call has landed again since the version they hold."""
    place = ["source_file", "row_in_file"]
    newer = latest.select("id", F.struct(*place).alias("_latest"))
    return docs.join(newer, "id").where(F.col("_latest") != F.struct(*place)).select(*docs.columns)


# --- the amendment queue -------------------------------------------------

# Document fields an amendment may set or unset.
AMENDABLE_FIELDS = (
    "call_type_final_desc",
    "close_datetime",
    "analysis_neighborhood",
    "disposition",
    "priority_final",
)
ACTIONS = ("set_field", "unset_field", "pull_reading", "delete_call")


def _failure(types: Mapping[str, object]) -> Column:
    """Why an amendment cannot apply whatever the documents hold, or NULL."""
    action, field = F.col("action"), F.col("field_name")
    close_bad = (
        (action == "set_field")
        & (field == "close_datetime")
        & parse_feed_timestamp(F.col("new_value")).isNull()
    )
    known = [f for f in AMENDABLE_FIELDS if f in types]
    return (
        F.when(~action.isin(*ACTIONS), F.lit("unknown action"))
        .when(action.isin("set_field", "unset_field") & ~F.coalesce(field.isin(*known), F.lit(False)),
              F.lit("field cannot be amended"))
        .when(close_bad, F.lit("close_datetime is not a YYYY-MM-DDTHH:MM:SS time"))
    )


def apply_amendments(docs: DataFrame, amendments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the amendment queue in requested_at order, ties by amend_id.

    Returns (documents, report).  The outcome of the ordered queue is computed
    with joins and grouped aggregates instead of a replay, because:

    * a deleted document leaves the result, so only documents never deleted
      matter, and for them the last valid set/unset of each field (in queue
      order) decides its value;
    * reading pulls only remove values, so all pulls naming a document's
      dispatch number give the same array in any order;
    * nothing re-creates a document, so a resubmitted request changes nothing.

    The report lists, with a reason, amendments that failed (unparseable close
    time, unknown field or action) and those that named no document existing
    at their turn (unknown, or deleted earlier in the queue).
    """
    out = with_outcome(docs, amendments).where("_del is null")
    out = out.withColumns(amended_values(out)).select(*docs.columns)
    return out, _amendment_report(docs, _queue(docs, amendments))


def _queue(docs: DataFrame, amendments: DataFrame) -> DataFrame:
    """The amendments with their place in the queue and why they fail, if they do."""
    types = {f.name: f.dataType for f in docs.schema.fields}
    return amendments.withColumn("_ord", F.struct("requested_at", "amend_id")).withColumn("_fail", _failure(types))


def _deletions(q: DataFrame) -> DataFrame:
    deletions = q.where(F.col("_fail").isNull() & (F.col("action") == "delete_call"))
    return deletions.groupBy(F.col("call_id").alias("_id")).agg(F.min("_ord").alias("_del"))


def with_outcome(docs: DataFrame, amendments: DataFrame) -> DataFrame:
    """Documents beside what the queue does to them.

    `_del` is their first deletion, `_set` the last value set for each field
    and `_pulled` the reading values to remove; each is NULL where nothing is done.
    """
    valid = _queue(docs, amendments).where(F.col("_fail").isNull())
    setters = valid.where(F.col("action").isin("set_field", "unset_field")).withColumn(
        "_value", F.when(F.col("action") == "set_field", F.col("new_value"))
    )
    last_values = setters.groupBy(F.col("call_id").alias("_id")).agg(
        F.struct(
            *[
                F.max_by(
                    F.struct(F.col("_value").alias("v")),
                    F.when(F.col("field_name") == f, F.col("_ord")),
                ).alias(f)
                for f in AMENDABLE_FIELDS
            ]
        ).alias("_set")
    )
    pulls = (
        valid.where((F.col("action") == "pull_reading") & F.col("reading_value").isNotNull())
        .groupBy("cad_number")
        .agg(F.collect_set("reading_value").alias("_pulled"))
    )
    by_id = _deletions(valid).join(last_values, "_id", "full")
    return docs.join(by_id, "_id", "left").join(pulls, "cad_number", "left")


def amended_values(docs: DataFrame) -> dict[str, Column]:
    """The columns that the queue can change, for documents `with_outcome`."""
    new = {}
    for f in (f for f in docs.schema.fields if f.name in AMENDABLE_FIELDS):
        last = F.col(f"_set.{f.name}")
        value = parse_feed_timestamp(last.v) if f.name == "close_datetime" else last.v.cast(f.dataType)
        new[f.name] = F.when(last.isNotNull(), value).otherwise(F.col(f.name))
    pulled = F.col("_pulled")
    if "weather" in docs.columns:
        new["weather"] = F.when(pulled.isNotNull(), without_values(F.col("weather"), pulled)).otherwise(F.col("weather"))
    if "removed_values" in docs.columns:
        # Stored documents that share a reading list note what their own lacks.
        before = F.coalesce("removed_values", F.array().cast("array<double>"))
        new["removed_values"] = F.when(pulled.isNotNull(), F.array_union(before, pulled)).otherwise(F.col("removed_values"))
    return new


def named_documents(docs: DataFrame, amendments: DataFrame) -> DataFrame:
    """The documents that an amendment names, by `_id` or, to remove readings, by dispatch number."""
    ids = amendments.select(F.col("call_id").alias("_id")).where("_id is not null").distinct()
    pulled = amendments.where("action = 'pull_reading'").select("cad_number").where("cad_number is not null").distinct()
    return (
        docs.join(ids.withColumn("_named", F.lit(True)), "_id", "left")
        .join(pulled.withColumn("_pulled", F.lit(True)), "cad_number", "left")
        .where("_named or _pulled")
        .select(*docs.columns)
    )


def _amendment_report(docs: DataFrame, q: DataFrame) -> DataFrame:
    """Failed amendments and those whose target did not exist at their turn."""
    deleted = _deletions(q)
    ids = docs.select("_id", F.lit(True).alias("_exists"))
    by_id = (
        q.where(F.col("_fail").isNull() & (F.col("action") != "pull_reading"))
        .join(ids, q["call_id"] == ids["_id"], "left")
        .drop("_id")
        .join(deleted.withColumnRenamed("_id", "call_id"), "call_id", "left")
        .where(F.col("_exists").isNull() | (F.col("_del") < F.col("_ord")))
        .withColumn(
            "reason",
            F.when(F.col("_exists").isNull(), F.lit("no document with this _id"))
            .otherwise(F.lit("document deleted earlier")),
        )
    )
    # Per dispatch number: documents never deleted, and the latest deletion.
    cads = (
        docs.select("_id", "cad_number")
        .join(deleted, "_id", "left")
        .groupBy("cad_number")
        .agg(F.count_if(F.col("_del").isNull()).alias("_alive"), F.max("_del").alias("_last_del"))
    )
    by_cad = (
        q.where(F.col("_fail").isNull() & (F.col("action") == "pull_reading"))
        .join(cads, "cad_number", "left")
        .where(
            F.col("_alive").isNull()
            | ((F.col("_alive") == 0) & (F.col("_last_del") < F.col("_ord")))
        )
        .withColumn("reason", F.lit("no document with this cad_number"))
    )
    failed = q.where(F.col("_fail").isNotNull()).withColumn("reason", F.col("_fail"))
    cols = ["amend_id", "action", "call_id", "cad_number", "field_name", "requested_at"]
    return (
        failed.select(*cols, F.lit("failed").alias("status"), "reason")
        .unionByName(by_id.select(*cols, F.lit("unmatched").alias("status"), "reason"))
        .unionByName(by_cad.select(*cols, F.lit("unmatched").alias("status"), "reason"))
    )
