"""Loading documents, choosing weather responses, and the rules that keep
the store one document per id."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stormdesk.operators.enrich import first_versions, new_documents, pick_version
from stormdesk.operators.parse import parse_call_records, parse_weather_drops
from stormdesk.operators.weather import chosen_responses, daily_weather
from stormdesk.sources import store
from tests import fixture


def _typed(spark, rows):
    calls, _ = fixture.frames(spark, calls=rows)
    return parse_call_records(calls).rows


def _daily(spark, drops):
    _, d = fixture.frames(spark, drops=drops)
    return daily_weather(d, first_day=None, last_day=None)


def test_loading_twice_adds_nothing_and_late_weather_completes_a_day(spark, tmp_path):
    path = str(tmp_path / "docs")
    typed = _typed(spark, fixture.raw_call_rows())
    first = _daily(spark, fixture.drop_rows())
    store.append_documents(new_documents(typed, first), path)
    assert store.read_documents(spark, path).count() == 6
    store.append_documents(new_documents(typed, first, store.read_documents(spark, path)), path)
    assert store.read_documents(spark, path).count() == 6
    # Weather for day 16 lands later: its call (105) is stored, nothing else changes.
    later = _daily(spark, fixture.drop_rows() + [fixture.response(16, [1.0], drop_id=99)])
    store.append_documents(new_documents(typed, later, store.read_documents(spark, path)), path)
    docs = store.read_documents(spark, path)
    assert docs.count() == 7
    assert docs.where(F.col("_id") == "105").first()["day"] == fixture.day(16)
    assert docs.groupBy("_id").count().where("count > 1").count() == 0


def test_an_id_on_two_days_keeps_its_first_enrichable_version(spark):
    rows = fixture.raw_call_rows() + fixture.raw_call_rows(
        [("101", "C1-late", "2023-01-14T08:00:00.000", "2023-01-14T09:00:00.000", "TRAFFIC STOP",
          "ARREST", "False", "North")], folder_day=17)
    docs = new_documents(_typed(spark, rows), _daily(spark, fixture.drop_rows()))
    assert docs.where(F.col("_id") == "101").first()["cad_number"] == "C1"
    # With day 14 lacking weather, the later version on day 17 is the first enrichable one.
    only_17 = _daily(spark, [fixture.response(15, []), fixture.response(17, [3.0])])
    docs = new_documents(_typed(spark, rows), only_17)
    assert docs.where(F.col("_id") == "101").first()["cad_number"] == "C1-late"


def test_a_null_id_fails_the_load(spark):
    rows = fixture.raw_call_rows() + fixture.raw_call_rows(
        [(None, "C0", "2023-01-14T01:00:00.000", "", "X", "X", "False", "N")])
    with pytest.raises(Exception, match="without id"):
        new_documents(_typed(spark, rows), _daily(spark, fixture.drop_rows())).collect()


def test_latest_usable_response_wins(spark):
    early = dt.datetime(2023, 1, 17, 8)
    late = dt.datetime(2023, 1, 18, 8)
    drops = [
        fixture.response(14, [1.0], drop_id=1, fetched=early),
        fixture.response(14, [2.0], drop_id=2, fetched=late),
        fixture.response(14, [3.0], drop_id=3, fetched=late),          # tie: larger drop_id wins
        fixture.response(14, [9.0], drop_id=4, fetched=late + dt.timedelta(hours=1), status=500),
        fixture.response(14, [8.0], drop_id=5, fetched=late + dt.timedelta(hours=2), content='{"results": ['),
        fixture.response(15, [4.0], drop_id=6, station="S2"),
        fixture.response(15, [5.0], drop_id=7, station="S1"),          # ordered by station
        fixture.response(16, [], drop_id=8, content="{}"),              # no data: an empty list
    ]
    # A response with a malformed reading date is not a candidate at all.
    bad = fixture.response(16, [6.0], drop_id=9, fetched=late + dt.timedelta(days=9))
    drops.append(bad[:-1] + (bad[-1].replace("2023-01-16T00:00:00", "2023-01-16 00:00"),))
    got = {r["day"].day: [x["value"] for x in r["weather"]] for r in _daily(spark, drops).collect()}
    assert got == {14: [3.0], 15: [5.0, 4.0], 16: []}
    _, df = fixture.frames(spark, drops=drops)
    split = parse_weather_drops(df)
    assert sorted(r["drop_id"] for r in split.rejects.collect()) == [4, 5]
    assert split.rows.where(F.col("drop_id") == 9).first()["date"] is None
    assert split.rows.where(F.col("drop_id") == 8).count() == 0


def test_days_outside_the_period_are_left_out(spark):
    _, drops = fixture.frames(spark, drops=[fixture.response(14, [1.0])])
    assert daily_weather(drops).count() == 1
    assert daily_weather(drops, first_day=fixture.day(15), last_day=None).count() == 0
    assert daily_weather(drops, first_day=None, last_day=fixture.day(13)).count() == 0


def test_calls_that_landed_once_are_not_shuffled_to_find_first_versions(spark):
    rows = [(str(n), fixture.day(14), "f", n, "x" * 99) for n in range(200)]
    rows += [("7", fixture.day(13), "f", 900, "earlier"), ("8", fixture.day(15), "f", 1, "later"), rows[9]]
    calls = spark.createDataFrame(rows, "id string, day date, source_file string, row_in_file int, note string")
    firsts = first_versions(calls)
    assert sorted(map(tuple, firsts.collect())) == sorted(map(tuple, pick_version(calls).collect()))
    once = firsts._jdf.queryExecution().optimizedPlan().children().apply(0)
    assert "Union" in firsts._jdf.queryExecution().optimizedPlan().nodeName() and "LeftAnti" in once.toString()
    assert "min(struct" not in once.toString()


def test_only_readings_of_the_day_and_type_are_shuffled(spark):
    reading = '{"date": "2023-01-%sT00:00:00", "datatype": "%s", "station": "S1", "attributes": null, "value": %s}'
    content = '{"results": [%s]}' % ", ".join(reading % r for r in [("14", "HPCP", 1), ("14", "PRCP", 2), ("15", "PRCP", 3)])
    _, drops = fixture.frames(spark, drops=[fixture.response(14, [], drop_id=1, content=content)])
    assert [len(r.readings) for r in chosen_responses(drops, "PRCP").collect()] == [1]
    assert [len(r.readings) for r in chosen_responses(drops).collect()] == [3]
    assert [[x.value for x in r.weather] for r in daily_weather(drops).collect()] == [[2.0]]
