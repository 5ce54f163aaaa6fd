"""Landed JSON records, early weather readings, and loads from day folders."""

from __future__ import annotations

import datetime as dt
import json

from stormdesk.operators import feeds
from stormdesk.plans import base
from stormdesk.schemas import WEATHER_DROPS
from tests import fixture


def test_early_readings_are_compared_with_the_final_ones(spark):
    def sent(drop_id, start, readings):
        results = [{"date": f"2023-01-{d:02d}T00:00:00", "datatype": t, "station": "S1", "attributes": "", "value": v} for d, t, v in readings]
        row = fixture.response(start, [], drop_id=drop_id, content=json.dumps({"results": results}))
        return row

    drops = [
        sent(1, 14, [(14, "PRCP", 9.0), (15, "PRCP", 1.0), (15, "SNOW", None), (15, "PRCP", 8.0)]),
        sent(2, 15, [(15, "PRCP", None), (15, "PRCP", 3.0), (15, "SNOW", 4.0), (16, "PRCP", 5.0)]),
        sent(3, 16, [(16, "PRCP", 5.0)]),
        sent(4, 18, [(18, "PRCP", 5.0)]),  # nothing was sent early for this day
    ]
    found = feeds.early_weather_accuracy(spark.createDataFrame(drops, WEATHER_DROPS)).collect()
    assert sorted(map(tuple, found)) == [("S1", "PRCP", 2, 0, 1, 1.0, 2.0), ("S1", "SNOW", 1, 1, 0, None, None)]


def test_day_folders_are_loaded_once_and_only_when_complete(spark, tmp_path):
    # Made-up folders: complete, complete with an empty list, waiting, and one with a backup copy too many.
    reading = '[{"date":"2024-02-28T00:00:00","datatype":"PRCP","station":"S1","value":2.5}]'
    root, path = tmp_path / "landing", str(tmp_path / "documents")
    folders = {
        "2024-02-28": {"calls.csv": 'id,received_datetime,note\n7,bad time,"\\N"\n7,later row,\n8,,"a ""b"""\n', "weather.json": reading},
        "2024-02-29": {"calls.csv": "id,received_datetime\n7,later folder\n9,x\n", "weather.json": "[]"},
        "2024-03-01": {"calls.csv": "id,received_datetime\n10,x\n"},
        "2024-03-02": {"calls.csv": "id,received_datetime\n11,x\n", "calls.csv.bak": "id\n11\n", "weather.json": "[]"},
    }
    for day, files in folders.items():
        (root / day).mkdir(parents=True)
        for name, text in files.items():
            (root / day / name).write_text(text)

    def load():
        docs = base.load_day_folders(spark, str(root), path)
        return sorted((r["_id"], r.received_datetime, r.note, r.day.day, [w.value for w in r.weather]) for r in docs.collect())

    first = [("7", "bad time", "\\N", 28, [2.5]), ("8", None, 'a "b"', 28, [2.5]), ("9", "x", None, 29, [])]
    assert load() == first
    assert load() == first
    (root / "2024-03-01" / "weather.json").write_text("[]")
    assert load() == sorted([*first, ("10", "x", None, 1, [])])
