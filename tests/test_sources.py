"""Landing-area readers and the catalog name of the document store."""

from __future__ import annotations

import json

from stormdesk.operators.enrich import new_documents
from stormdesk.operators.parse import parse_call_records
from stormdesk.operators.weather import daily_weather
from stormdesk.sources import store
from tests import fixture


def test_register_and_drop_documents(spark, tmp_path):
    calls, drops = fixture.frames(spark)
    docs = new_documents(parse_call_records(calls).rows, daily_weather(drops, first_day=None, last_day=None))
    path = str(tmp_path / "docs")
    store.append_documents(docs, path)
    store.register_documents(spark, "call_documents", path)
    assert spark.table("call_documents").count() == 6
    store.drop_documents(spark, "call_documents")
    assert not spark.catalog.tableExists("call_documents")
    assert store.read_documents(spark, path).count() == 6
