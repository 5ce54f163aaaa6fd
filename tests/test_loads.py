"""What lands later is stored later; every reading is exported."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stormdesk.operators import changes
from stormdesk.plans import base, jobs, live
from stormdesk.sources import store, tables
from tests import fixture
from tests.conftest import assert_same_rows, sf_dir


def test_calls_that_land_later_are_stored_by_the_next_load(spark, tmp_path):
    source, folder = sf_dir("sf0.001"), str(tmp_path)
    calls = spark.read.parquet(f"{source}/dispatch_calls.parquet")
    spark.read.parquet(f"{source}/weather_drops.parquet").write.parquet(f"{folder}/weather_drops.parquet")
    early = F.col("landing_day") < dt.date(2022, 6, 1)
    calls.where(early).write.parquet(f"{folder}/dispatch_calls.parquet")
    first = jobs.enrich_and_store_calls_job(spark, folder).count()
    calls.where(~early).write.mode("append").parquet(f"{folder}/dispatch_calls.parquet")
    spark.catalog.refreshByPath(folder)
    second = jobs.enrich_and_store_calls_job(spark, folder).count()
    assert first < second == jobs.enrich_and_store_calls_job(spark, source).count()
    assert jobs.count_documents_job(spark, folder).first()[0] == second


def _long_list(spark):
    readings = [(dt.datetime(2022, 7, 1), "PRCP", f"s{i}", None, float(i)) for i in range(30)]
    schema = base.daily_weather_rows(spark, sf_dir("sf0.001")).schema["weather"].dataType.simpleString()
    return spark.createDataFrame([("a", readings), ("b", []), ("c", None)], f"_id string, weather {schema}")


def test_calls_of_any_year_are_enriched(spark, tmp_path):
    for name, rows in zip(("dispatch_calls", "weather_drops"), fixture.frames(spark)):
        moved = {c: F.replace(F.col(c), F.lit("2023-01"), F.lit("2024-03")) for c, t in rows.dtypes if t == "string"}
        moved |= {c: F.add_months(c, 14) for c, t in rows.dtypes if t == "date"}
        rows.withColumns(moved).write.parquet(f"{tmp_path}/{name}.parquet")
    days = {r.day for r in jobs.enrich_and_store_calls_job(spark, str(tmp_path)).select("day").distinct().collect()}
    assert days == {dt.date(2024, 3, 14), dt.date(2024, 3, 15), dt.date(2024, 3, 17)}


def test_the_flat_export_is_made_once_for_each_load(spark):
    folder = sf_dir("sf0.001")
    first = jobs.flat_table(spark, folder)
    assert jobs.flat_table(spark, folder) is first
    base.documents(spark, folder, load=True)
    again = jobs.flat_table(spark, folder)
    assert again is not first and again.count() == first.count() > 0


def test_a_load_in_periods_gives_the_same_documents(spark, tmp_path, monkeypatch):
    folder = sf_dir("sf0.001")
    whole = base.load_documents(spark, folder, str(tmp_path / "whole"))
    sizes, write = [], store.append_documents
    monkeypatch.setattr(store, "append_documents", lambda docs, *a: sizes.append(docs.count()) or write(docs, *a))
    monkeypatch.setattr(base, "CALLS_PER_PERIOD", 100)
    parts = base.load_documents(spark, folder, str(tmp_path / "parts"))
    assert len(sizes) == base.MOST_PERIODS and max(sizes) < whole.count() / 4
    assert_same_rows(parts.select(whole.columns).collect(), whole.collect())


def test_documents_go_on_sharing_reading_lists_when_they_change(spark, tmp_path):
    folder, source = sf_dir("sf0.001"), str(tmp_path / "docs")
    docs = base.load_documents(spark, folder, source)
    amendments = tables.call_amendments(spark, folder)
    expected = changes.apply_amendments(docs, amendments)[0]
    path = live.copy_of_store(spark, source)
    changed = live.change(
        spark, path, lambda d: changes.apply_amendments(d, amendments)[0], lambda d: changes.named_documents(d, amendments), stored=True)
    assert "weather" not in spark.read.parquet(source).columns + spark.read.parquet(path).columns
    assert_same_rows(changed.select(docs.columns).collect(), expected.collect())

    one = changed.where("exists(weather, r -> r.value = 0)").first()
    expected = store.write_version(changes.remove_weather_readings(changed, one.cad_number, 0.0), spark)
    again = live.change(
        spark, path, lambda d: changes.remove_weather_readings(d, one.cad_number, 0.0), lambda d: d.where(F.col("cad_number") == one.cad_number))
    assert_same_rows(again.select(docs.columns).collect(), expected.select(docs.columns).collect())
    own = store.read_rows(spark, path).where("weather is not null")
    assert {r.cad_number for r in own.select("cad_number").collect()} == {one.cad_number}
