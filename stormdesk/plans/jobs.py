"""One job per query: read a folder of landed tables, run the plan, return rows.

Each job takes (spark, tables_dir) and returns a DataFrame of the query's
columns.  Parameters that a caller would pass are keyword arguments with the
defaults used when the job runs on its own.  Jobs that save a table write it
under the session's shared workspace (`spark.checkpoint.dir`) and return the
table read back.
"""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormdesk.operators import (
    approx,
    changes,
    documents as docq,
    feeds,
    hourly as hw,
    incidents,
    ingest,
    landing,
    models,
    patterns,
    places,
    reports,
    staffing,
    summary,
    tabular,
    tracking,
)
from stormdesk.operators.enrich import DOCUMENT_COLUMNS, new_calls
from stormdesk.operators.parse import parse_call_records, parse_weather_drops
from stormdesk.operators.weather import daily_weather
from stormdesk.plans import base, live
from stormdesk.plans.backfill import backfill
from stormdesk.sources import landing as landing_io
from stormdesk.sources import store, tables

READING_COLUMNS = ["drop_id", "pos", "landing_day", "request_start", "fetched_at", "date_text", "date",
                   "datatype", "station", "attributes", "value"]
TYPED_COLUMNS = ["id", "cad_number", "received_datetime", "close_datetime", "call_type_original_desc",
                 "call_type_final_desc", "sensitive_call", "analysis_neighborhood", "day", "source_file",
                 "row_in_file"]
LANDED_COLUMNS = ["id", "cad_number", "received_datetime", "close_datetime", "call_type_original_desc",
                  "call_type_final_desc", "sensitive_call", "analysis_neighborhood", "source_file",
                  "row_in_file", "day"]

RUN_DATE = dt.date(2022, 7, 1)


# --- parsing and landing ------------------------------------------------------


def parse_call_records_job(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Type the landed calls; the raw rows set aside are saved with a reason at `rejects_path`."""
    parsed = parse_call_records(tables.dispatch_calls(spark, tables_dir))
    _save_rejects(parsed.rejects, rejects_path, "call_rejects")
    return parsed.rows.select(*TYPED_COLUMNS)


def parse_weather_drops_job(spark: SparkSession, tables_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Readings of the landed responses; those set aside are saved with a reason at `rejects_path`."""
    parsed = parse_weather_drops(tables.weather_drops(spark, tables_dir))
    _save_rejects(parsed.rejects, rejects_path, "weather_rejects")
    return parsed.rows.select(*READING_COLUMNS)


def _save_rejects(rejects: DataFrame, path: str | None, kind: str) -> None:
    rejects.write.mode("errorifexists").parquet(path or store.fresh_path(rejects.sparkSession, kind))


def ingest_calls_day_job(
    spark: SparkSession, tables_dir: str, run_date: dt.date = RUN_DATE, lag: int = 1,
    cap: int | None = None, root: str | None = None,
) -> DataFrame:
    """Land the calls received the day before `run_date` as that day's CSV folder."""
    day = ingest.calls_day(run_date, lag)
    rows = ingest.calls_on_day(tables.dispatch_calls(spark, tables_dir), day, cap)
    root = root or store.fresh_path(spark, "landed_calls")
    landing_io.write_calls_day(rows, root, day)
    landed = landing_io.read_landed_calls(spark, root, [day])
    return landed.select(*LANDED_COLUMNS)


def ingest_weather_day_job(
    spark: SparkSession, tables_dir: str, run_date: dt.date = RUN_DATE, lag: int = 3,
    datatype: str = "PRCP", root: str | None = None,
) -> DataFrame:
    """Land the reading list of the day three days before `run_date`."""
    day = ingest.readings_day(run_date, lag)
    rows = ingest.weather_day(tables.weather_drops(spark, tables_dir), run_date, lag, datatype)
    root = root or store.fresh_path(spark, "landed_weather")
    if not rows.isEmpty():
        landing_io.write_weather_day(rows, root, day)
        return landing_io.read_landed_weather(spark, root).where(F.col("day") == F.lit(day))
    return rows


def build_daily_weather_job(
    spark: SparkSession, tables_dir: str, datatype: str = "PRCP",
    first_day: dt.date | None = dt.date(2022, 1, 1), last_day: dt.date | None = dt.date(2023, 1, 31),
) -> DataFrame:
    """The daily reading lists from `first_day` to `last_day`, written as a table partitioned by day.

    Without a bound, all days on that side are built.
    """
    daily = daily_weather(tables.weather_drops(spark, tables_dir), datatype, first_day, last_day)
    return store.write_version(daily, spark, "daily_weather").select("day", "weather")


def backfill_run_dates_job(
    spark: SparkSession, tables_dir: str, first_run: dt.date = dt.date(2022, 7, 1),
    last_run: dt.date = dt.date(2022, 7, 14), calls_root: str | None = None,
    weather_root: str | None = None,
) -> DataFrame:
    return backfill(spark, tables_dir, first_run, last_run, calls_root, weather_root)


def enrich_and_store_calls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every call that has landed with its day's weather and is not stored yet; return all documents."""
    return base.documents(spark, tables_dir, load=True).select(*DOCUMENT_COLUMNS)


# --- document queries -------------------------------------------------------------


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return base.documents(spark, tables_dir)


def find_documents_job(spark, tables_dir, cond="sensitive_call AND analysis_neighborhood IS NOT NULL"):
    return docq.find_documents(_docs(spark, tables_dir), cond).select(*DOCUMENT_COLUMNS)


def _first_value(df: DataFrame, col: str):
    row = df.where(F.col(col).isNotNull()).agg(F.min(col).alias("v")).first()
    return None if row is None else row["v"]


def ids_for_cad_number_job(spark, tables_dir, cad: str | None = None):
    """Ids of a dispatch number; by default the smallest number shared by stored ids."""
    docs = _docs(spark, tables_dir)
    if cad is None:
        shared = docs.groupBy("cad_number").agg(F.count("*").alias("n")).where("n > 1")
        cad = _first_value(shared, "cad_number") or _first_value(docs, "cad_number")
    return docq.ids_for_cad_number(docs, cad)


def calls_by_type_and_weather_job(spark, tables_dir, pattern: str = "traffic|noise", limit: float = 5.0):
    return summary.calls_by_type_and_weather(_docs(spark, tables_dir), base.summary(spark, tables_dir), pattern, limit)


def count_documents_job(spark, tables_dir, cond=None):
    return docq.count_documents(_docs(spark, tables_dir), cond)


def top_call_types_job(spark, tables_dir, n: int = 10):
    return docq.top_call_types(_docs(spark, tables_dir), n)


def daily_call_type_weather_job(spark, tables_dir):
    return summary.daily_call_type_weather(base.summary(spark, tables_dir))


def sensitive_unchanged_types_job(spark, tables_dir, n: int = 10):
    return docq.sensitive_unchanged_types(_docs(spark, tables_dir), n)


def latest_calls_job(spark, tables_dir, n: int = 10):
    return summary.latest_calls(_docs(spark, tables_dir), base.summary(spark, tables_dir), n)


def enriched_days_job(spark, tables_dir, days=None):
    """Which of the given days (by default every day of January 2022) are stored."""
    if days is None:
        days = [dt.date(2022, 1, 1) + dt.timedelta(days=i) for i in range(31)]
    return docq.enriched_days(_docs(spark, tables_dir), days)


# --- the landing area -------------------------------------------------------------


def _files(spark, tables_dir):
    return landing.landed_files(tables.dispatch_calls(spark, tables_dir), tables.weather_drops(spark, tables_dir))


def distinct_days_job(spark, tables_dir):
    return landing.distinct_days(tables.dispatch_calls(spark, tables_dir), tables.weather_drops(spark, tables_dir))


def complete_day_files_job(spark, tables_dir):
    return landing.complete_day_files(_files(spark, tables_dir))


def files_by_type_job(spark, tables_dir, ext: str = ".csv"):
    return landing.files_by_type(_files(spark, tables_dir), ext)


def select_readings_job(spark, tables_dir, datatype="PRCP", station=None,
                        start=dt.date(2022, 3, 1), end=dt.date(2022, 3, 31)):
    readings = parse_weather_drops(tables.weather_drops(spark, tables_dir)).rows
    return landing.select_readings(readings, datatype, station, start, end).select(
        "drop_id", "pos", "date", "datatype", "station", "value"
    )


# --- the flat export and tabular queries ----------------------------------------


# The last export of each store, with the documents it was made from.
_EXPORTS: dict[tuple[str, int | None], tuple[DataFrame, DataFrame]] = {}


def flat_table(spark, tables_dir, slots: int | None = None) -> DataFrame:
    """Export the stored documents to a flat CSV and read it back typed.

    The export is made once for each load of the documents.
    """
    docs, key = _docs(spark, tables_dir), (base.store_path(spark, tables_dir), slots)
    exported_from, table = _EXPORTS.get(key, (None, None))
    if exported_from is not docs:
        path = store.fresh_path(spark, "flat_csv")
        flat = tabular.flatten_documents(docs, slots)
        landing_io.write_flat_csv(flat, path)
        table = landing_io.read_flat_csv(spark, path, flat.schema)
        _EXPORTS[key] = (docs, table)
    return table


def export_flat_csv_job(spark, tables_dir):
    """The flat export read back, with each document's readings gathered from its columns again."""
    return tabular.gather_readings(flat_table(spark, tables_dir)).select(
        "_id", "cad_number", "received_datetime", "close_datetime", "call_type_original_desc",
        "analysis_neighborhood", "intersection_name", "readings", "weather_values",
    )


def count_rows_job(spark, tables_dir):
    return tabular.count_rows(flat_table(spark, tables_dir))


def daily_max_weather_job(spark, tables_dir):
    return tabular.daily_max_weather(_docs(spark, tables_dir))


def daily_call_counts_job(spark, tables_dir, n: int = 10):
    return tabular.daily_call_counts(_docs(spark, tables_dir), n)


def call_with_daily_max_job(spark, tables_dir, call_id: str | None = None):
    docs = _docs(spark, tables_dir)
    if call_id is None:
        call_id = _first_value(docs, "_id")
    return tabular.call_with_daily_max(docs, call_id)


def neighborhood_count_lag_job(spark, tables_dir, n: int = 7, limit: int | None = None):
    return tabular.neighborhood_count_lag(_docs(spark, tables_dir), n, limit)


def earliest_reclassified_calls_job(spark, tables_dir, n: int = 10):
    return tabular.earliest_reclassified_calls(_docs(spark, tables_dir), n)


# --- changes to the store --------------------------------------------------------
#
# `path` names the store to change. Without it, a job changes a copy of the
# documents, so that queries beside it keep theirs.


def _store(spark, tables_dir, path: str | None) -> str:
    if path is None:
        _docs(spark, tables_dir)
        path = live.copy_of_store(spark, base.store_path(spark, tables_dir))
    return path


def insert_document_job(spark, tables_dir, values=None, path: str | None = None):
    """Insert one document; by default a hand-entered call with one reading."""
    if values is None:
        values = {
            "_id": "manual-0001",
            "id": "manual-0001",
            "cad_number": "manual-0001",
            "received_datetime": dt.datetime(2022, 7, 1, 12, 0),
            "day": dt.date(2022, 7, 1),
            "weather": [(dt.datetime(2022, 7, 1), "PRCP", "manual", None, 1.5)],
        }
    path = _store(spark, tables_dir, path)
    one = changes.one_document(store.read_documents(spark, path), values)
    return live.insert(spark, path, one).select("_id", "cad_number", "received_datetime", "weather")


def insert_documents_job(spark, tables_dir, batch: DataFrame | None = None, path: str | None = None):
    """Insert a batch; by default the latest version of every call still waiting
    for weather, stored without readings and with a `waiting_since` column."""
    path = _store(spark, tables_dir, path)
    if batch is None:
        waiting = _latest_calls(spark, tables_dir).join(
            store.read_documents(spark, path).select(F.col("_id").alias("id")), "id", "left_anti")
        batch = waiting.select(
            F.col("id").alias("_id"), "id", "cad_number", "received_datetime", "day",
            F.col("day").alias("waiting_since"),
        )
    return live.insert(spark, path, batch).select("_id", "cad_number", "received_datetime", "weather")


def update_documents_job(spark, tables_dir, cond="close_datetime IS NULL AND call_type_final_desc IS NULL",
                         assignments=None, path: str | None = None):
    if assignments is None:
        assignments = {"call_type_final_desc": "call_type_original_desc", "analysis_neighborhood": None}
    changed = live.change(
        spark, _store(spark, tables_dir, path),
        lambda docs: changes.update_documents(docs, cond, assignments), lambda docs: docs.where(cond),
    )
    return changed.select("_id", "call_type_final_desc", "close_datetime", "analysis_neighborhood")


def remove_weather_readings_job(spark, tables_dir, cad: str | None = None, value: float = 0.0, path: str | None = None):
    path = _store(spark, tables_dir, path)
    if cad is None:
        cad = _first_value(store.read_documents(spark, path), "cad_number")
    changed = live.change(
        spark, path,
        lambda docs: changes.remove_weather_readings(docs, cad, value), lambda docs: docs.where(F.col("cad_number") == cad),
    )
    return changed.select("_id", "cad_number", "weather")


def delete_documents_job(spark, tables_dir, cond="sensitive_call", path: str | None = None):
    changed = live.change(
        spark, _store(spark, tables_dir, path),
        lambda docs: changes.delete_documents(docs, cond), lambda docs: docs.where(cond),
    )
    return changed.select("_id", "cad_number", "received_datetime")


def _amend(spark, tables_dir, path: str) -> DataFrame:
    """Apply the amendment queue to the store at `path` and save the report of what did not apply."""
    amendments = tables.call_amendments(spark, tables_dir)
    _, report = changes.apply_amendments(store.read_documents(spark, path), amendments)
    store.write_version(report, spark, "amendment_reports")
    return live.change(
        spark, path,
        lambda docs: changes.apply_amendments(docs, amendments)[0], lambda docs: changes.named_documents(docs, amendments),
        stored=True,
    )


def apply_call_amendments_job(spark, tables_dir, path: str | None = None):
    return _amend(spark, tables_dir, _store(spark, tables_dir, path)).select(
        "_id", "call_type_final_desc", "close_datetime", "analysis_neighborhood", "weather"
    )


def maintain_daily_summary_job(spark, tables_dir, path: str | None = None):
    """The store's summary of daily calls per type, after the amendment queue has changed the documents."""
    path = _store(spark, tables_dir, path)
    live.summary(spark, path)
    _amend(spark, tables_dir, path)
    return summary.daily_call_type_weather(live.summary(spark, path)).select(
        "received_date", "call_type_original_desc", "count", "max_weather_val"
    )


def refresh_stored_calls_job(spark, tables_dir, path: str | None = None):
    """Bring the stored documents up to date with later landed versions of their calls."""
    latest = store.write_version(_latest_calls(spark, tables_dir), spark, "latest_versions", by_day=False)
    refreshed = live.change(
        spark, _store(spark, tables_dir, path),
        lambda docs: changes.refresh_versions(docs, latest), lambda docs: changes.outdated(docs, latest), stored=True,
    )
    return refreshed.select(
        "_id", "cad_number", "received_datetime", "close_datetime", "call_type_final_desc", "disposition",
        "analysis_neighborhood", "day", "weather",
    )


def document_change_feed_job(spark, tables_dir):
    """What the amendment queue changes in the stored documents, for copies that follow them."""
    _docs(spark, tables_dir)
    path = base.store_path(spark, tables_dir)
    return tracking.document_changes(
        store.read_rows(spark, path), tables.call_amendments(spark, tables_dir), lambda rows: store.with_readings(rows, path)
    )


def drop_documents_job(spark, tables_dir):
    """Store the documents as a table of this job's own, drop it with its data, and load it again.

    Returns the documents stored, those left after the drop, and those stored again.
    """
    name = f"stormdesk_documents_{uuid.uuid4().hex}"

    def load() -> int:
        daily = store.write_version(base.daily_weather_rows(spark, tables_dir), spark, "daily_weather", by_day=False)
        store.save_documents(new_calls(base.typed_calls(spark, tables_dir), daily), name, daily)
        return spark.table(name).count()

    stored = load()
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]
    store.drop_documents(spark, name)
    left = spark.table(name) if spark.catalog.tableExists(name) else store.read_documents(spark, location)
    remaining = 0 if left is None else left.count()
    reloaded = load()
    store.drop_documents(spark, name)
    return spark.createDataFrame([(stored, remaining, reloaded)], "stored long, remaining long, reloaded long")


def call_version_history_job(spark, tables_dir):
    """Every state of each call and when it was known, written as a table."""
    history = tracking.call_version_history(base.typed_calls(spark, tables_dir))
    return store.write_version(history, spark, "call_versions", by_day=False)


def _latest_calls(spark, tables_dir) -> DataFrame:
    return changes.upsert_latest_versions(None, base.typed_calls(spark, tables_dir))


def upsert_latest_call_versions_job(spark, tables_dir, current: DataFrame | None = None):
    """Write the latest version of every call as a table.

    With `current`, an earlier result with all its columns, only the landing
    days from its last one on are read and merged into it.
    """
    calls = base.typed_calls(spark, tables_dir)
    if current is not None:
        last = current.agg(F.max("day")).first()[0]
        calls = calls if last is None else calls.where(F.col("day") >= F.lit(last))
    latest = changes.upsert_latest_versions(current, calls)
    return store.write_version(latest, spark, "latest_versions", by_day=False).select(
        "id", "cad_number", "received_datetime", "close_datetime", "call_type_final_desc", "day",
        "source_file", "row_in_file",
    )


def filter_calls_job(spark, tables_dir, start=dt.date(2022, 3, 1), end=dt.date(2022, 5, 31),
                     types=("TRAFFIC STOP", "NOISE NUISANCE", "THEFT"),
                     neighborhoods=("Harbor Flats", "Cedar Hill", "Mill Bend")):
    return docq.filter_calls(_docs(spark, tables_dir), start, end, types, neighborhoods).select(
        "_id", "received_datetime", "call_type_original_desc", "analysis_neighborhood"
    )


# --- hourly weather ----------------------------------------------------------------


def _hourly(spark, tables_dir):
    return hw.hourly_city_weather(tables.hourly_observations(spark, tables_dir))


def hourly_city_weather_job(spark, tables_dir):
    return _hourly(spark, tables_dir)


def attach_hourly_weather_job(spark, tables_dir):
    return hw.attach_hourly_weather(_docs(spark, tables_dir), _hourly(spark, tables_dir)).select(
        "_id", "received_datetime", "obs_hour", "temperature_c", "sky_condition"
    )


def weather_at_hour_job(spark, tables_dir, day=dt.date(2022, 7, 1), hour: int = 14):
    return hw.weather_at_hour(_hourly(spark, tables_dir), day, hour)


def call_types_by_condition_job(spark, tables_dir):
    joined = hw.attach_hourly_weather(_docs(spark, tables_dir), _hourly(spark, tables_dir))
    return hw.call_types_by_condition(joined)


def top_weather_conditions_job(spark, tables_dir, n: int = 5):
    return hw.top_weather_conditions(_hourly(spark, tables_dir), n)


def temperature_call_correlation_job(spark, tables_dir):
    return hw.temperature_call_correlation(_hourly(spark, tables_dir), _docs(spark, tables_dir))


# --- reports -------------------------------------------------------------------------


def top_neighborhoods_job(spark, tables_dir, n: int = 10):
    return reports.top_neighborhoods(_docs(spark, tables_dir), n)


def seasonal_call_counts_job(spark, tables_dir):
    return reports.seasonal_call_counts(_docs(spark, tables_dir))


def daily_calls_with_precipitation_job(spark, tables_dir):
    return reports.daily_calls_with_precipitation(base.daily_weather_rows(spark, tables_dir), _docs(spark, tables_dir))


def wet_day_call_effect_job(spark, tables_dir):
    return reports.wet_day_call_effect(daily_calls_with_precipitation_job(spark, tables_dir))


def neighborhood_wet_day_effect_job(spark, tables_dir):
    return reports.neighborhood_wet_day_effect(base.daily_weather_rows(spark, tables_dir), _docs(spark, tables_dir))


def precipitation_type_shift_job(spark, tables_dir):
    return reports.precipitation_type_shift(base.daily_weather_rows(spark, tables_dir), _docs(spark, tables_dir))


def hourly_rain_call_lag_job(spark, tables_dir, max_lag: int = 3):
    rain = reports.hourly_precipitation(tables.weather_drops(spark, tables_dir))
    return reports.hourly_rain_call_lag(rain, _docs(spark, tables_dir), max_lag)


def canonical_call_types_job(spark, tables_dir):
    return reports.canonical_call_types(base.typed_calls(spark, tables_dir))


def reclassification_matrix_job(spark, tables_dir):
    return reports.reclassification_matrix(_docs(spark, tables_dir))


def reclassification_rate_by_neighborhood_job(spark, tables_dir):
    return reports.reclassification_rate_by_neighborhood(_docs(spark, tables_dir))


def calendar_lag_neighborhood_counts_job(spark, tables_dir, n: int = 7):
    return reports.calendar_lag_neighborhood_counts(_docs(spark, tables_dir), n)


def rolling_7day_neighborhood_counts_job(spark, tables_dir):
    return reports.rolling_7day_neighborhood_counts(_docs(spark, tables_dir))


def monthly_call_trend_job(spark, tables_dir):
    return reports.monthly_call_trend(_docs(spark, tables_dir))


def weekday_hour_call_profile_job(spark, tables_dir):
    return reports.weekday_hour_call_profile(_docs(spark, tables_dir))


def call_resolution_times_job(spark, tables_dir):
    return reports.call_resolution_times(_docs(spark, tables_dir))


def resolution_minutes_by_condition_job(spark, tables_dir):
    joined = hw.attach_hourly_weather(_docs(spark, tables_dir), _hourly(spark, tables_dir))
    return reports.resolution_minutes_by_condition(joined)


def type_resolution_by_condition_job(spark, tables_dir):
    joined = hw.attach_hourly_weather(_docs(spark, tables_dir), _hourly(spark, tables_dir))
    return reports.type_resolution_by_condition(joined)


def sensitive_share_by_neighborhood_job(spark, tables_dir):
    return reports.sensitive_share_by_neighborhood(_docs(spark, tables_dir))


def shared_cad_numbers_job(spark, tables_dir):
    return reports.shared_cad_numbers(tables.dispatch_calls(spark, tables_dir))


def late_landing_report_job(spark, tables_dir):
    return reports.late_landing_report(base.typed_calls(spark, tables_dir))


def weather_coverage_gaps_job(spark, tables_dir):
    return reports.weather_coverage_gaps(base.typed_calls(spark, tables_dir), base.daily_weather_rows(spark, tables_dir))


def station_daily_precip_check_job(spark, tables_dir):
    return reports.station_daily_precip_check(tables.weather_drops(spark, tables_dir))


def neighborhood_call_rates_job(spark, tables_dir):
    return reports.neighborhood_call_rates(tables.neighborhoods(spark, tables_dir), _docs(spark, tables_dir))


def daily_peak_open_calls_job(spark, tables_dir):
    return staffing.daily_peak_open_calls(_latest_calls(spark, tables_dir))


def near_repeat_calls_job(spark, tables_dir, radius: Decimal = Decimal("0.002"), days: int = 7):
    """Which call types tend to recur close by within days."""
    return patterns.near_repeat_calls(_latest_calls(spark, tables_dir), radius, days)


def rain_spell_calls_job(spark, tables_dir, max_gap: int = 6):
    """The city's calls during each spell of rain and just before it."""
    spells = patterns.rain_spells(base.daily_weather_rows(spark, tables_dir, "HPCP"), max_gap)
    return patterns.rain_spell_calls(spells, _latest_calls(spark, tables_dir))


def response_times_by_weather_job(spark, tables_dir):
    return staffing.response_times_by_weather(
        daily_calls_with_precipitation_job(spark, tables_dir), _docs(spark, tables_dir))


# --- estimates, incidents and models ----------------------------------------------


def approx_distinct_cads_by_neighborhood_job(spark, tables_dir):
    return approx.approx_distinct_cads_by_neighborhood(base.typed_calls(spark, tables_dir))


def approx_resolution_quantiles_job(spark, tables_dir):
    return approx.approx_resolution_quantiles(_docs(spark, tables_dir))


def approx_top_call_types_job(spark, tables_dir):
    return approx.approx_top_call_types(base.typed_calls(spark, tables_dir))


def incident_groups_job(spark, tables_dir):
    return incidents.incident_groups(tables.dispatch_calls(spark, tables_dir))


def neighborhood_call_profile_clusters_job(spark, tables_dir, k: int = 4):
    return models.neighborhood_call_profile_clusters(_docs(spark, tables_dir), k)


def reclassification_classifier_job(spark, tables_dir):
    return models.reclassification_classifier(_docs(spark, tables_dir), _hourly(spark, tables_dir))


def daily_call_volume_model_job(spark, tables_dir):
    return models.daily_call_volume_model(
        _docs(spark, tables_dir), base.daily_weather_rows(spark, tables_dir), _hourly(spark, tables_dir)
    )


# --- neighbourhoods and early weather ----------------------------------------------


def _placed_calls(spark, tables_dir) -> DataFrame:
    latest = _latest_calls(spark, tables_dir).select("id", "call_type_original_desc", "analysis_neighborhood", "intersection_point")
    return places.fill_missing_neighborhoods(latest, tables.neighborhoods(spark, tables_dir))


def fill_missing_neighborhoods_job(spark, tables_dir):
    """The neighbourhood of every call, taken from the nearest call that has one where its own is missing."""
    return _placed_calls(spark, tables_dir).select("id", "neighborhood", "source", "distance")


def neighborhood_excess_by_type_job(spark, tables_dir):
    """Which call types a neighbourhood has more or fewer of than its number of residents suggests."""
    return places.neighborhood_excess_by_type(_placed_calls(spark, tables_dir), tables.neighborhoods(spark, tables_dir))


def early_weather_accuracy_job(spark, tables_dir):
    """How reliable the readings are that arrive a day before the final ones."""
    return feeds.early_weather_accuracy(tables.weather_drops(spark, tables_dir))


# --- quarantine and reports --------------------------------------------------------


def call_rejects_job(spark, tables_dir):
    """Landed call rows whose received time cannot be read, with the reason."""
    return parse_call_records(tables.dispatch_calls(spark, tables_dir)).rejects


def audit_call_load_job(spark, tables_dir):
    """What a load made of every landed call row, per folder day."""
    docs = base.documents(spark, tables_dir, load=True)
    return tracking.call_load_audit(
        tables.dispatch_calls(spark, tables_dir), base.daily_weather_rows(spark, tables_dir), docs)


def weather_rejects_job(spark, tables_dir):
    """Weather responses that failed or are not one complete JSON object."""
    return parse_weather_drops(tables.weather_drops(spark, tables_dir)).rejects


def amendment_report_job(spark, tables_dir):
    """Amendments that failed or named no document existing at their turn."""
    _, report = changes.apply_amendments(_docs(spark, tables_dir), tables.call_amendments(spark, tables_dir))
    return report
