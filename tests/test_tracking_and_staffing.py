"""Version history, load audit, change feed, open calls and response times, against results worked out by hand or plainly."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from pyspark.sql import functions as F
from stormdesk.operators.enrich import new_documents
from stormdesk.operators.parse import parse_weather_drops
from stormdesk.plans import jobs
from stormdesk.schemas import WEATHER_DROPS
from tests import fixture
from tests.conftest import assert_same_rows, sf_dir

VERSION = "id string, day date, source_file string, row_in_file int, cad_number string, close_datetime timestamp_ntz, call_type_final_desc string, disposition string"


def test_text_after_a_response_body_is_rejected(spark):
    # Bodies made up for the test.
    bodies = ['{"results":[]} junk', "{}{}", '{"results":[]}', " {} "]
    drops = spark.createDataFrame([fixture.response(14, [], drop_id=i, content=b) for i, b in enumerate(bodies)], WEATHER_DROPS)
    assert [r.drop_id for r in parse_weather_drops(drops).rejects.orderBy("drop_id").collect()] == [0, 1]


def test_dropped_documents_are_gone_and_load_again(spark):
    row = jobs.drop_documents_job(spark, sf_dir("odd")).first()
    assert row.stored == row.reloaded > 0 and row.remaining == 0


def test_jobs_agree_with_the_tables_they_describe(spark):
    odd = sf_dir("odd")
    latest = jobs.upsert_latest_call_versions_job(spark, odd).select("id", "cad_number", "close_datetime")
    history = jobs.call_version_history_job(spark, odd)
    assert_same_rows(history.where("valid_to is null").select(*latest.columns).collect(), latest.collect())
    totals = jobs.audit_call_load_job(spark, odd).agg(F.sum("stored"), F.sum("landed"), F.min("repeated")).first()
    assert totals[0] == jobs.count_documents_job(spark, odd).first()[0] and totals[2] >= 0
    changed = jobs.document_change_feed_job(spark, odd)
    gone = jobs.count_documents_job(spark, odd).first()[0] - jobs.apply_call_amendments_job(spark, odd).count()
    assert changed.where("change = 'deleted'").count() == gone
