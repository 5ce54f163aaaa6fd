"""Changes to a stored documents table last, cost what they touch, and keep the summary in step.

The documents are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import re
import os

import pytest
from pyspark.sql import functions as F

from stormdesk.operators import changes, summary
from stormdesk.operators.enrich import new_documents
from stormdesk.plans import live
from stormdesk.sources import store

READING = "struct<date: timestamp_ntz, datatype: string, station: string, attributes: string, value: double>"
SCHEMA = f"_id string, id string, cad_number string, received_datetime timestamp_ntz, close_datetime timestamp_ntz, call_type_original_desc string, weather array<{READING}>, day date"
DAYS = [dt.date(2024, 2, 27) + dt.timedelta(days=n) for n in range(5)]


def _row(n, day, hour=9, kind="THEFT", readings=(1.0,), received=None):
    time = dt.datetime.combine(received or day, dt.time(hour, n % 60))
    weather = [(dt.datetime.combine(day, dt.time()), "PRCP", "S1", None, value) for value in readings]
    return (f"{n:04}", f"{n:04}", f"C{n:04}", time, None, kind, weather, day)


@pytest.fixture
def path(spark):
    rows = [_row(n, DAYS[n % 5], kind="THEFT" if n % 3 else "NOISE", readings=(float(n % 5), None)) for n in range(40)]
    # Received on the last day, but landed with an earlier folder and with none of its readings.
    rows.append(_row(90, DAYS[1], hour=23, received=DAYS[4], readings=()))
    return live.copy_of(spark.createDataFrame(rows, SCHEMA))


def _files(path):
    return {os.path.join(folder, f) for folder, _, files in os.walk(path.removeprefix("file:")) for f in files if f.endswith(".parquet")}


def _reopened(spark, path):
    return store.read_documents(spark.newSession(), path)


def test_an_inserted_document_and_its_new_column_stay(spark, path):
    before = _files(path)
    one = changes.one_document(store.read_documents(spark, path), {"_id": "new", "day": DAYS[2], "note": "seen"})
    live.insert(spark, path, one)
    found = _reopened(spark, path)
    assert found.count() == 42 and found.where("note = 'seen'").first()["_id"] == "new"
    assert before < _files(path)


@pytest.mark.parametrize("ids", [["0001"], ["a", "a"], [None]])
def test_a_refused_batch_adds_no_file(spark, path, ids):
    before = _files(path)
    with pytest.raises(changes.RejectedChange):
        live.insert(spark, path, spark.createDataFrame([(i, DAYS[0]) for i in ids], "_id string, day date"))
    assert _files(path) == before


def test_a_change_of_nothing_writes_nothing(spark, path):
    before = _files(path)
    live.change(spark, path, lambda d: changes.delete_documents(d, "_id = 'x'"), lambda d: d.where("_id = 'x'"))
    assert _files(path) == before


def _rows_read(df):
    """Rows that the scan of a plan without shuffles hands on after skipping row groups."""
    query = df._jdf.queryExecution()
    query.executedPlan().executeCollect()
    leaf = query.executedPlan().collectLeaves().apply(0)
    return leaf.metrics().get("numOutputRows").get().value()


def test_lookups_skip_files_without_the_value(spark, tmp_path):
    rows = spark.range(20_000).select(
        F.format_string("%06d", "id").alias("_id"), F.sha2(F.col("id").cast("string"), 256).alias("cad_number"),
        F.date_add(F.lit(DAYS[0]), (F.col("id") % 4).cast("int")).alias("day"),
    )
    store.append_documents(rows, str(tmp_path / "docs"))
    docs = store.read_documents(spark, str(tmp_path / "docs"))
    one = docs.where("_id = '000123'").first()
    by_number = docs.where(F.col("cad_number") == one.cad_number).select("_id")
    assert [r["_id"] for r in by_number.collect()] == ["000123"]
    assert _rows_read(by_number) < 8_000
    for file in _files(str(tmp_path / "docs")):
        ids = [r["_id"] for r in spark.read.parquet(file).select("_id").collect()]
        assert ids == sorted(ids)


def test_a_load_of_one_day_does_not_shuffle_the_stored_ids(spark, path):
    stored = _reopened(spark, path)
    ids = store.write_version(stored.where(F.col("day") == F.lit(DAYS[0])).select("id"), spark, "landed", by_day=False)
    from stormdesk.operators.enrich import stored_ids

    plan = stored_ids(stored, ids)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_a_second_load_adds_only_new_ids(spark, path):
    calls = spark.createDataFrame(
        [("0001", DAYS[0], "f", 1), ("5000", DAYS[0], "f", 2), ("5000", DAYS[0], "f", 3)], "id string, day date, source_file string, row_in_file int")
    daily = spark.createDataFrame([(DAYS[0], [])], f"day date, weather array<{READING}>")
    assert [r["_id"] for r in new_documents(calls, daily, _reopened(spark, path)).collect()] == ["5000"]


def test_a_second_load_saves_ids_and_not_whole_calls_to_find_new_ones(spark, path, monkeypatch):
    saved, write = [], store.write_version
    monkeypatch.setattr(store, "write_version", lambda rows, *a, **k: saved.append(rows.columns) or write(rows, *a, **k))
    calls = spark.createDataFrame([("5000", DAYS[0], "f", 2)], "id string, day date, source_file string, row_in_file int")
    daily = spark.createDataFrame([(DAYS[0], [])], f"day date, weather array<{READING}>")
    assert new_documents(calls, daily, _reopened(spark, path)).count() == 1
    assert saved and all(columns == ["id"] for columns in saved)


def test_refreshed_documents_take_the_latest_version_but_keep_day_and_weather(spark):
    schema = f"_id string, id string, cad_number string, disposition string, source_file string, row_in_file int, weather array<{READING}>, day date"
    docs = [("1", "1", "A", "x", "d1", 1, [], DAYS[0]), ("2", "2", "B", "y", "d1", 2, None, DAYS[1])]
    path = live.copy_of(spark.createDataFrame(docs, schema))
    latest = spark.createDataFrame(
        [("1", " A2 ", None, "d9", 7, DAYS[4]), ("2", "B", "y", "d1", 2, DAYS[1]), ("3", "C", "z", "d9", 8, DAYS[4])],
        "id string, cad_number string, disposition string, source_file string, row_in_file int, day date")
    before = _files(path)
    for _ in range(2):
        live.change(spark, path, lambda d: changes.refresh_versions(d, latest), lambda d: changes.outdated(d, latest))
        found = _reopened(spark, path).orderBy("_id").collect()
        assert [(r["_id"], r.cad_number, r.disposition, r.weather, r.day) for r in found] == [
            ("1", " A2 ", None, [], DAYS[0]), ("2", "B", "y", None, DAYS[1])]
    assert {f for f in before if f"day={DAYS[1]}" in f} < _files(path)


def test_a_store_that_cannot_be_read_does_not_pass_for_an_empty_one(spark, tmp_path):
    assert store.read_documents(spark, str(tmp_path / "none")) is None
    (tmp_path / "bad").mkdir()
    assert store.read_documents(spark, str(tmp_path / "bad")) is None
    (tmp_path / "bad" / "part.parquet").write_text("not a table")
    with pytest.raises(Exception):
        store.read_documents(spark, str(tmp_path / "bad"))


def test_documents_are_sorted_and_shuffled_without_their_readings(spark):
    calls = spark.createDataFrame([("1", DAYS[0])], "_id string, day date")
    lists = spark.createDataFrame([(DAYS[0], ["much text"])], "day date, weather array<string>")
    lists = store.write_version(lists, spark, "daily_weather", by_day=False)
    written = store._clustered(calls, lists)
    steps = re.findall(r"\b(BroadcastHashJoin|Sort|Exchange hashpartitioning)\b", written._jdf.queryExecution().executedPlan().toString())
    assert steps == ["BroadcastHashJoin", "Sort", "Exchange hashpartitioning"]
    assert [tuple(r) for r in written.collect()] == [("1", DAYS[0], ["much text"])]


def test_a_copy_keeps_missing_and_empty_reading_lists_apart(spark):
    rows = [("1", DAYS[0], None), ("2", DAYS[0], []), ("3", DAYS[1], [1.5, None]), ("4", None, [1.5]), ("5", DAYS[1], [1.5])]
    docs = spark.createDataFrame(rows, "_id string, day date, weather array<double>")
    copied = spark.read.parquet(live.copy_of(docs)).select("_id", "day", "weather")
    assert sorted((tuple(r) for r in copied.collect()), key=lambda r: r[0]) == rows
