"""A small hand-built landing: call rows and weather responses for five days.

All values are made up for the tests.  Days 14, 15 and 17 of January 2023
have weather (15 has an empty list, 17 repeats a value and has a NULL one);
16 and 18 have none, so their calls wait.
"""

from __future__ import annotations

import datetime as dt
import json

from stormdesk.schemas import CALL_TEXT_COLUMNS, DISPATCH_CALLS, WEATHER_DROPS

HEADER = [
    "id", "cad_number", "received_datetime", "close_datetime", "call_type_original_desc",
    "call_type_final_desc", "sensitive_call", "analysis_neighborhood",
]
CALLS = [
    ("101", "C1", "2023-01-14T08:00:00.000", "2023-01-14T08:30:00.000", "TRAFFIC STOP", "TRAFFIC STOP", "False", "North"),
    ("102", "C2", "2023-01-14T09:30:00.000", "", "TRAFFIC STOP", "ARREST", "True", "North"),
    ("103", "C3", "2023-01-14T23:59:59.000", "2023-01-15T00:20:00.000", "NOISE", "NOISE", "True", "South"),
    ("104", "C4", "2023-01-15T00:00:00.000", "", "NOISE", "", "True", "North"),
    ("105", "C5", "2023-01-16T12:00:00.000", "", "TRAFFIC STOP", "TRAFFIC STOP", "False", "North"),
    ("99", "C6", "2023-01-17T07:00:00.000", "2023-01-17T07:45:00.000", "Traffic Hazard", "TOW", "False", "North"),
    ("106", "C6", "2023-01-17T10:00:00.000", "", "", "", "True", ""),
    ("106", "C7", "2023-01-17T11:00:00.000", "", "NOISE", "NOISE", "False", "South"),
    ("107", "C8", "2023-01-18T05:00:00.000", "", "NOISE", "NOISE", "False", "South"),
]
READINGS = {14: [0.0, 25.0, 40.0], 15: [], 17: [30.0, None, 30.0, 5.0]}


def day(d: int) -> dt.date:
    return dt.date(2023, 1, d)


def raw_call_rows(calls=CALLS, folder_day: int | None = None):
    """Rows in the landed dispatch_calls shape, one file per received day
    (or all in the folder of `folder_day`)."""
    rows, line = [], {}
    for values in calls:
        rec = dict(zip(HEADER, values))
        d = folder_day or int(rec["received_datetime"][8:10])
        line[d] = line.get(d, 0) + 1
        full = [rec.get(c) for c in CALL_TEXT_COLUMNS]
        rows.append((*full, day(d), f"landing/2023-01-{d:02d}/calls.csv", line[d]))
    return rows


def response(d: int, values, station: str = "S1", drop_id: int | None = None,
             fetched: dt.datetime | None = None, status: int = 200, content: str | None = None):
    results = [
        {"date": f"2023-01-{d:02d}T00:00:00", "datatype": "PRCP", "station": station,
         "attributes": ",,W,", "value": v}
        for v in values
    ]
    body = content if content is not None else json.dumps({"metadata": {}, "results": results})
    return (
        drop_id if drop_id is not None else d,
        day(d + 3),
        f"landing/2023-01-{d + 3:02d}/precip_{station}.json",
        f"precip_{station}.json",
        fetched or dt.datetime(2023, 1, d + 3, 8, 0),
        day(d),
        day(d + 1),
        status,
        body,
    )


def drop_rows():
    return [response(d, v) for d, v in READINGS.items()]


def frames(spark, calls=None, drops=None):
    return (
        spark.createDataFrame(calls if calls is not None else raw_call_rows(), DISPATCH_CALLS),
        spark.createDataFrame(drops if drops is not None else drop_rows(), WEATHER_DROPS),
    )
