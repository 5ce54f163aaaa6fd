"""Results do not depend on the session time zone or the partition count."""

from __future__ import annotations

import datetime as dt
from stormdesk.plans import jobs
from tests.conftest import assert_same_rows, sf_dir


def test_queries_agree_across_zones_and_partition_counts(spark):
    names = ["daily_call_type_weather", "hourly_city_weather", "weather_at_hour", "weekday_hour_call_profile",
             "monthly_call_trend", "call_resolution_times", "station_daily_precip_check"]
    folder = sf_dir("sf0.001")
    base = {n: getattr(jobs, f"{n}_job")(spark, folder).collect() for n in names}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        for n in names:
            assert_same_rows(getattr(jobs, f"{n}_job")(spark, folder).collect(), base[n])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
