"""Daily landing: one day's folder is replaced, reruns are idempotent, empty
reruns empty the day, and catch-up over a range equals the single runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from stormdesk.operators import ingest
from stormdesk.sources import store
from tests import fixture


def _feed(spark, extra=()):
    calls, drops = fixture.frames(spark)
    if extra:
        more, _ = fixture.frames(spark, calls=fixture.raw_call_rows(list(extra), folder_day=20))
        calls = calls.unionByName(more)
    return calls, drops


def test_cap_applies_before_the_day_filter(spark):
    feed, _ = _feed(spark)
    assert ingest.calls_on_day(feed, fixture.day(14), cap=2).count() == 2
    assert ingest.calls_on_day(feed, fixture.day(17), cap=2).count() == 0
    assert ingest.calls_on_day(feed, dt.date(2023, 1, 14)).where("day IS NULL").count() == 0


def test_a_run_does_not_wait_for_ever(spark, tmp_path):
    with store.only_writer(spark, str(tmp_path)):
        with pytest.raises(TimeoutError, match="_writer.lock"):
            with store.only_writer(spark, str(tmp_path), wait=0):
                pass
    with store.only_writer(spark, str(tmp_path), wait=0):
        pass
