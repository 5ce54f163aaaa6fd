"""Table changes: inserts, updates, deletions and the amendment queue, the
last checked against a one-at-a-time replay in plain Python."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stormdesk.operators import changes
from stormdesk.operators.enrich import new_documents
from stormdesk.operators.parse import parse_call_records
from stormdesk.operators.weather import daily_weather
from stormdesk.schemas import CALL_AMENDMENTS
from tests import fixture


@pytest.fixture(scope="module")
def docs(spark):
    calls, drops = fixture.frames(spark)
    return new_documents(parse_call_records(calls).rows, daily_weather(drops, first_day=None, last_day=None)).cache()


def test_insert_documents_all_or_nothing(spark, docs):
    batch = spark.createDataFrame([("n1", "C100", "note"), ("n2", "C101", None)], "_id string, cad_number string, extra string")
    out = changes.insert_documents(docs, batch)
    assert out.count() == 8 and "extra" in out.columns
    assert out.where(F.col("_id") == "101").first()["extra"] is None
    for bad in ([("n1", "x", None), ("n1", "y", None)], [(None, "x", None)], [("101", "x", None)]):
        with pytest.raises(changes.RejectedChange):
            changes.insert_documents(docs, spark.createDataFrame(bad, "_id string, cad_number string, extra string"))


def test_insert_one_document(docs):
    out = changes.insert_document(docs, {"_id": "m1", "cad_number": "C9", "received_datetime": dt.datetime(2023, 1, 20)})
    assert out.count() == 7
    with pytest.raises(changes.RejectedChange):
        changes.insert_document(docs, {"_id": "99"})


def test_update_reads_old_values_and_refuses_id(docs):
    out = changes.update_documents(
        docs, "analysis_neighborhood = 'North'",
        {"analysis_neighborhood": "call_type_final_desc", "call_type_final_desc": None},
    )
    rows = {r["_id"]: r for r in out.collect()}
    assert rows["102"]["analysis_neighborhood"] == "ARREST" and rows["102"]["call_type_final_desc"] is None
    assert rows["103"]["analysis_neighborhood"] == "South" and rows["103"]["call_type_final_desc"] == "NOISE"
    assert out.count() == docs.count()
    # NULL condition (106 has no neighbourhood) is false.
    assert rows["106"]["call_type_final_desc"] is None and rows["106"]["analysis_neighborhood"] is None
    with pytest.raises(changes.RejectedChange):
        changes.update_documents(docs, None, {"_id": "'x'"})


def test_delete_documents_keeps_null_condition_rows(docs):
    out = changes.delete_documents(docs, "analysis_neighborhood = 'North'")
    assert sorted(r["_id"] for r in out.collect()) == ["103", "106"]


def _replay(docs_rows, amendments):
    """The queue applied one amendment at a time, as a reference."""
    state = {r["_id"]: dict(r.asDict()) for r in docs_rows}
    for a in sorted(amendments, key=lambda a: (a[7], a[0])):
        amend_id, call_id, cad, action, field, new_value, reading_value, *_ = a
        if action == "delete_call":
            state.pop(call_id, None)
        elif action in ("set_field", "unset_field"):
            if call_id not in state:
                continue
            if action == "unset_field":
                state[call_id][field] = None
            elif field == "close_datetime":
                try:
                    state[call_id][field] = dt.datetime.strptime(new_value, "%Y-%m-%dT%H:%M:%S.%f")
                except (TypeError, ValueError):
                    continue
            else:
                state[call_id][field] = new_value
        elif action == "pull_reading":
            for d in state.values():
                if d["cad_number"] == cad:
                    d["weather"] = [r for r in d["weather"] if r["value"] is None or r["value"] != reading_value]
    return state


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_amendment_queue_matches_a_sequential_replay(spark, docs, seed):
    rng = random.Random(seed)
    ids = ["101", "102", "103", "104", "106", "99", "nope"]
    cads = ["C1", "C6", "C3", "none"]
    fields = ["call_type_final_desc", "close_datetime", "analysis_neighborhood", "disposition"]
    rows = []
    for i in range(60):
        action = rng.choice(["set_field", "set_field", "unset_field", "pull_reading", "delete_call"])
        when = dt.datetime(2023, 2, 1) + dt.timedelta(minutes=rng.randrange(30))  # ties on purpose
        field = rng.choice(fields) if action in ("set_field", "unset_field") else None
        value = None
        if action == "set_field":
            value = rng.choice(["2023-01-20T10:00:00.000", "bad time"]) if field == "close_datetime" else f"v{i}"
        rows.append((
            i, None if action == "pull_reading" else rng.choice(ids),
            rng.choice(cads) if action == "pull_reading" else None, action, field, value,
            rng.choice([0.0, 25.0, 30.0, 5.0]) if action == "pull_reading" else None, when, "u1",
        ))
    amendments = spark.createDataFrame(rows, CALL_AMENDMENTS)
    out, report = changes.apply_amendments(docs, amendments)
    expected = _replay(docs.collect(), rows)
    got = {r["_id"]: r.asDict() for r in out.collect()}
    assert sorted(got) == sorted(expected)
    for k, e in expected.items():
        for f in ("call_type_final_desc", "close_datetime", "analysis_neighborhood", "disposition"):
            assert got[k][f] == e[f], (k, f)
        assert [r["value"] for r in got[k]["weather"]] == [r["value"] for r in e["weather"]]
    failed = {r["amend_id"] for r in report.where("status = 'failed'").collect()}
    assert failed == {r[0] for r in rows if r[3] == "set_field" and r[5] == "bad time"}


def test_latest_versions_merge_order_does_not_matter(spark):
    rows = fixture.raw_call_rows() + fixture.raw_call_rows(
        [("101", "C1", "2023-01-14T08:00:00.000", "2023-01-14T09:00:00.000", "TRAFFIC STOP", "CITATION",
          "False", "North")], folder_day=16) + fixture.raw_call_rows(
        [("101", "C1", "2023-01-14T08:00:00.000", "", "TRAFFIC STOP", "ARREST", "False", "North")], folder_day=19)
    calls, _ = fixture.frames(spark, calls=rows)
    typed = parse_call_records(calls).rows
    all_at_once = changes.upsert_latest_versions(None, typed)
    days = sorted({r["day"] for r in typed.select("day").collect()})
    table = None
    for d in days:
        table = changes.upsert_latest_versions(table, typed.where(F.col("day") == F.lit(d)))
    again = changes.upsert_latest_versions(table, typed.where(F.col("day") == F.lit(days[2])))
    def key(df):
        return sorted(tuple(r) for r in df.select("id", "day", "call_type_final_desc").collect())

    assert key(all_at_once) == key(table) == key(again)
    assert all_at_once.where(F.col("id") == "101").first()["call_type_final_desc"] == "ARREST"
