"""Changes to a stored documents table that every later reader sees, with its daily summary kept in step.

Only one writer may change a store at a time. The summary lies beside the
store; it is made when first asked for.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormdesk.operators import changes
from stormdesk.operators.summary import summarise_days
from stormdesk.sources import store


def copy_of(docs: DataFrame) -> str:
    """Store `docs` as a table of their own and return its path."""
    path = store.fresh_path(docs.sparkSession, "documents")
    with store.short_shuffles(docs.sparkSession):
        docs, lists = store.split_lists(docs)
        store.write_by_day(docs, path, "errorifexists", fresh=True, lists=lists)
    return path


def copy_of_store(spark: SparkSession, source: str) -> str:
    """Copy the store at `source` and return the path of the copy."""
    path = store.fresh_path(spark, "documents")
    store.copy_store(spark, source, path)
    return path


def _summary_path(path: str) -> str:
    return path.rstrip("/") + "_summary"


def summary(spark: SparkSession, path: str) -> DataFrame:
    """The daily summary of the documents at `path`; see `operators.summary`."""
    found = store.read_documents(spark, _summary_path(path))
    return _renew(spark, path) if found is None else found


def _renew(spark: SparkSession, path: str, days: set[dt.date | None] | None = None) -> DataFrame:
    """Count the documents of `days` again, or of all days if there is no summary yet."""
    docs, old = store.read_documents(spark, path), store.read_documents(spark, _summary_path(path))
    if old is None or days is None:
        new = summarise_days(docs)
    else:
        new = old.where(~store.among(days)).unionByName(summarise_days(docs.where(store.among(days))))
    with store.staged(new) as rows:
        rows.write.mode("overwrite").parquet(_summary_path(path))
    return spark.read.parquet(_summary_path(path))


def _in_step(spark: SparkSession, path: str, days: set[dt.date | None]) -> DataFrame:
    if store.read_documents(spark, _summary_path(path)) is not None:
        _renew(spark, path, days)
    return store.read_documents(spark, path)


def append(spark: SparkSession, path: str, docs: DataFrame, lists: DataFrame | None = None) -> DataFrame:
    """Append documents with new ids, and return the store as a new reader finds it.

    With `lists`, the documents share the reading lists of their days.
    """
    with store.staged(docs) as rows:
        days = store.days_of(rows)
        if days:
            rows = rows if lists is None else store.share_readings(rows, lists.where(store.among(days)), path)
            store.append_documents(rows, path)
    return _in_step(spark, path, days)


def insert(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Append a batch, whose columns may differ from the stored ones, or refuse it as a whole.

    See `changes.new_documents`; a refused batch leaves no file in the store.
    """
    with store.staged(batch) as rows:
        return append(spark, path, changes.new_documents(store.read_documents(spark, path), rows))


def _row_by_row(changed: Callable[[DataFrame], DataFrame], path: str) -> Callable[[DataFrame], DataFrame]:
    """`changed` for rows as stored: documents whose readings it leaves alone go on sharing them."""

    def change_rows(rows: DataFrame) -> DataFrame:
        if "reading_list" not in rows.columns:
            return changed(rows)
        docs = changed(store.with_readings(rows, path, named=True).withColumn("_given", F.col("weather")))
        shares = F.col("reading_list").isNotNull() & F.col("weather").eqNullSafe(F.col("_given"))
        own = {"weather": F.when(~shares, F.col("weather"))}
        return docs.withColumns(own | {c: F.when(shares, F.col(c)) for c in ("reading_list", "removed_values")}).drop("_given")

    return change_rows


def change(
    spark: SparkSession, path: str, changed: Callable[[DataFrame], DataFrame], touched: Callable[[DataFrame], DataFrame],
    stored: bool = False,
) -> DataFrame:
    """Change documents in the store and return it as a new reader finds it.

    `changed` gives the documents after the change, `touched` those that the
    change may alter or remove. Only the days of these are read and written
    again, and the days that altered documents move to. With `stored`, `changed`
    gets them as stored (see `store.read_rows`), so it can shuffle them without
    their readings.
    """
    changed = changed if stored else _row_by_row(changed, path)
    held = store.read_rows(spark, path)
    with store.short_shuffles(spark):
        days = store.days_of(touched(store.with_readings(held, path)))
        moved = days
        while moved:
            with store.staged(changed(held.where(store.among(days)))) as rows:
                moved = store.days_of(rows) - days
                if not moved:
                    store.replace_days(rows, path, days)
            days |= moved
    return _in_step(spark, path, days)
