"""Plan checks: no Python in the query plans, filters reach the scan, top-k
avoids a global sort, and size-bounded sides are broadcast."""

from __future__ import annotations

import pytest

from stormdesk.plans import base, jobs
from tests.conftest import sf_dir

SCALE = "sf0.001"
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "parse_call_records", "daily_call_type_weather", "top_call_types", "calls_by_type_and_weather",
    "neighborhood_count_lag", "hourly_city_weather", "attach_hourly_weather", "rolling_7day_neighborhood_counts",
    "station_daily_precip_check", "shared_cad_numbers", "approx_distinct_cads_by_neighborhood",
])
def test_no_python_in_plans(spark, name):
    text = plan(getattr(jobs, f"{name}_job")(spark, sf_dir(SCALE)))
    assert not any(node in text for node in PYTHON_NODES), name


def test_top_k_uses_take_ordered(spark):
    df = jobs.top_call_types_job(spark, sf_dir(SCALE))
    df.collect()
    assert "TakeOrderedAndProject" in plan(df)


def test_day_filter_reaches_the_scan(spark):
    from pyspark.sql import functions as F

    from stormdesk.operators.ingest import calls_on_day
    from stormdesk.sources import tables
    import datetime as dt

    df = calls_on_day(tables.dispatch_calls(spark, sf_dir(SCALE)), dt.date(2022, 6, 30))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(received_datetime,2022-06-30)" in text
    docs = base.documents(spark, sf_dir(SCALE)).where(F.col("day") == F.lit(dt.date(2022, 6, 30)))
    assert "PartitionFilters: [isnotnull(day" in plan(docs)


def test_projection_prunes_the_scan(spark):
    df = jobs.top_call_types_job(spark, sf_dir(SCALE))
    text = plan(df)
    assert "ReadSchema: struct<call_type_original_desc:string>" in text


def test_hourly_table_is_broadcast(spark):
    df = jobs.attach_hourly_weather_job(spark, sf_dir(SCALE))
    assert "BroadcastHashJoin" in plan(df)


def test_each_weather_response_is_parsed_once(spark):
    df = base.daily_weather_rows(spark, sf_dir(SCALE))
    assert df._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1


def test_parsing_saves_the_raw_rows_it_sets_aside(spark, tmp_path):
    jobs.parse_call_records_job(spark, sf_dir("odd"), str(tmp_path / "calls"))
    jobs.parse_weather_drops_job(spark, sf_dir("odd"), str(tmp_path / "weather"))
    calls = spark.read.parquet(str(tmp_path / "calls"))
    assert {"received_datetime", "intersection_point", "reason"} <= set(calls.columns) and not calls.isEmpty()
    assert spark.read.parquet(str(tmp_path / "weather")).where("reason IS NULL").isEmpty()


def test_the_change_feed_looks_readings_up_after_the_amendments_are_joined(spark):
    text = plan(jobs.document_change_feed_job(spark, sf_dir(SCALE)))
    assert 0 < text.index("LeftSingle") < text.index("LeftOuter")
