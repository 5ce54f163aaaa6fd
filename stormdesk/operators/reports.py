"""Reports over calls and weather: rankings, trends, rates and data checks.

All are grouped aggregates, equi-joins on small keys (day, hour, month,
neighbourhood) and range windows over per-day counts, so the big inputs are
combined map-side and only small per-key tables meet in joins or windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormdesk.functions import canonical_type, microseconds
from stormdesk.operators.hourly import hour_of
from stormdesk.operators.weather import chosen_responses


def _rdate() -> Column:
    return F.to_date("received_datetime")


def _with_neighborhood(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("analysis_neighborhood").isNotNull())


def top_neighborhoods(docs: DataFrame, n: int) -> DataFrame:
    """Neighbourhoods (exact text, NULL left out) ranked by stored calls."""
    return (
        _with_neighborhood(docs)
        .groupBy("analysis_neighborhood")
        .agg(F.count("*").alias("count"))
        .orderBy(F.desc("count"), F.asc("analysis_neighborhood"))
        .limit(n)
    )


def season_of(month: Column) -> Column:
    """Meteorological season of a month number."""
    return (
        F.when(month.isin(12, 1, 2), F.lit("winter"))
        .when(month.isin(3, 4, 5), F.lit("spring"))
        .when(month.isin(6, 7, 8), F.lit("summer"))
        .when(month.isin(9, 10, 11), F.lit("autumn"))
    )


def seasonal_call_counts(docs: DataFrame) -> DataFrame:
    """Calls per season over all years together."""
    return (
        docs.where(F.col("received_datetime").isNotNull())
        .groupBy(season_of(F.month("received_datetime")).alias("season"))
        .agg(F.count("*").alias("count"))
    )


def _values(weather: Column) -> Column:
    return F.filter(F.transform(weather, lambda r: r.getField("value")), lambda v: v.isNotNull())


def daily_calls_with_precipitation(daily: DataFrame, docs: DataFrame) -> DataFrame:
    """Per day of the daily-weather table: stored calls of that folder day and
    the count, mean and maximum of its non-null reading values."""
    calls = docs.groupBy("day").agg(F.count("*").alias("calls"))
    values = _values(F.col("weather"))
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
    per_day = daily.select(
        "day",
        F.size(values).cast("long").alias("readings"),
        F.when(F.size(values) > 0, total / F.size(values)).alias("precip_mean"),
        F.array_max(values).alias("precip_max"),
    )
    return per_day.join(calls, "day", "left").select(
        "day",
        F.coalesce("calls", F.lit(0)).cast("long").alias("calls"),
        "readings",
        "precip_mean",
        "precip_max",
    )


def wet_day_call_effect(daily_calls: DataFrame) -> DataFrame:
    """Average calls on wet (some precipitation) and dry folder days."""
    return (
        daily_calls.where(F.col("precip_max").isNotNull())
        .groupBy(F.when(F.col("precip_max") > 0, "wet").otherwise("dry").alias("day_class"))
        .agg(F.count("*").alias("days"), F.sum("calls").alias("total_calls"))
        .withColumn("mean_calls", F.col("total_calls") / F.col("days"))
    )


def day_classes(daily: DataFrame) -> DataFrame:
    """Wet or dry class of each day with a non-null reading, with the number
    of days of each class on every row.

    The table has one row per calendar day, so the class counts are taken
    with a window over the whole table and the result is small enough to
    broadcast however many calls there are.
    """
    precip_max = F.array_max(_values(F.col("weather")))
    everywhere = Window.partitionBy()
    return (
        daily.where(precip_max.isNotNull())
        .select("day", F.when(precip_max > 0, "wet").otherwise("dry").alias("day_class"))
        .withColumns(
            {
                "wet_days": F.count_if(F.col("day_class") == "wet").over(everywhere),
                "dry_days": F.count_if(F.col("day_class") == "dry").over(everywhere),
            }
        )
    )


def neighborhood_wet_day_effect(daily: DataFrame, docs: DataFrame) -> DataFrame:
    """Per neighbourhood: mean stored calls per wet and per dry folder day and
    their ratio.

    A mean divides the class's calls by all days of that class, so days on
    which a neighbourhood had no call count as zero.  Calls of days without
    a reading are left out, as are calls without a neighbourhood.  Counts are
    combined per neighbourhood before the exchange, so a neighbourhood holding
    a large share of the calls adds one row per task to the shuffle.
    """
    classes = F.broadcast(day_classes(daily))
    per = (
        _with_neighborhood(docs)
        .select("analysis_neighborhood", "day")
        .join(classes, "day")
        .groupBy("analysis_neighborhood")
        .agg(
            F.max("wet_days").alias("wet_days"),
            F.max("dry_days").alias("dry_days"),
            F.count_if(F.col("day_class") == "wet").alias("wet_calls"),
            F.count_if(F.col("day_class") == "dry").alias("dry_calls"),
        )
    )
    wet_mean = F.try_divide(F.col("wet_calls").cast("double"), F.col("wet_days"))
    dry_mean = F.try_divide(F.col("dry_calls").cast("double"), F.col("dry_days"))
    return per.select(
        "analysis_neighborhood",
        "wet_days",
        "dry_days",
        "wet_calls",
        "dry_calls",
        wet_mean.alias("wet_mean_calls"),
        dry_mean.alias("dry_mean_calls"),
        F.when(dry_mean > 0, wet_mean / dry_mean).alias("wet_dry_ratio"),
    )


def precipitation_type_shift(daily: DataFrame, docs: DataFrame) -> DataFrame:
    """Per canonical original type: its share of the calls of wet folder days
    and of dry folder days, and the change between them.

    Calls without a type form the NULL group, so the shares of a class sum to
    one.  Calls of days without a reading are left out.  The class totals
    are taken over the aggregated rows, one per type, after the per-type
    counts are combined map-side.
    """
    classes = F.broadcast(day_classes(daily).select("day", "day_class"))
    per = (
        docs.select(canonical_type(F.col("call_type_original_desc")).alias("call_type"), "day")
        .join(classes, "day")
        .groupBy("call_type")
        .agg(
            F.count_if(F.col("day_class") == "wet").alias("wet_calls"),
            F.count_if(F.col("day_class") == "dry").alias("dry_calls"),
        )
    )
    everywhere = Window.partitionBy()
    wet_share = F.try_divide(F.col("wet_calls").cast("double"), F.sum("wet_calls").over(everywhere))
    dry_share = F.try_divide(F.col("dry_calls").cast("double"), F.sum("dry_calls").over(everywhere))
    return per.select(
        "call_type", "wet_calls", "dry_calls", wet_share.alias("wet_share"), dry_share.alias("dry_share")
    ).withColumn("share_shift", F.col("wet_share") - F.col("dry_share"))


def hourly_precipitation(drops: DataFrame) -> DataFrame:
    """City precipitation per hour: the mean of the stations' hourly (HPCP)
    values in the chosen responses.

    Readings come from each chosen response's own request day, as in the
    daily lists; NULL values are left out.  The exploded readings are
    aggregated per hour with a map-side partial aggregate, leaving one row
    per calendar hour.
    """
    readings = chosen_responses(drops).select("request_start", F.explode("readings.reading").alias("r")).where(
        (F.col("r.datatype") == "HPCP")
        & (F.to_date(F.col("r.date")) == F.col("request_start"))
        & F.col("r.value").isNotNull()
    )
    return readings.groupBy(hour_of("r.date").alias("hour")).agg(
        F.avg("r.value").alias("precip_mm")
    )


def hourly_rain_call_lag(rain: DataFrame, docs: DataFrame, max_lag: int = 3) -> DataFrame:
    """How calls in an hour follow the rain of the same and earlier hours.

    For each lag of 0 to `max_lag` hours: the hours having both calls and a
    precipitation value `lag` hours before, the Pearson correlation of calls
    and that precipitation (NULL for fewer than two hours or a constant
    series), the wet hours among them and the mean calls after wet and after
    dry hours.  Calls and rain are both reduced to one row per hour before
    the lags are formed, so the work after that grows with the calendar, not
    with the calls.
    """
    calls = docs.groupBy(hour_of("received_datetime").alias("hour")).agg(
        F.count("*").alias("calls")
    )
    lagged = rain.select(
        F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_hours"), "hour", "precip_mm"
    ).withColumn("hour", F.col("hour") + F.make_dt_interval(hours=F.col("lag_hours")))
    pairs = lagged.join(calls, "hour")
    wet = F.col("precip_mm") > 0
    corr = F.try_divide(F.covar_samp("precip_mm", "calls"), F.stddev_samp("precip_mm") * F.stddev_samp("calls"))
    return pairs.groupBy("lag_hours").agg(
        F.count("*").alias("hours"),
        F.when(F.count("*") >= 2, corr).alias("correlation"),
        F.count_if(wet).alias("wet_hours"),
        F.avg(F.when(wet, F.col("calls"))).alias("wet_mean_calls"),
        F.avg(F.when(F.col("precip_mm") == 0, F.col("calls"))).alias("dry_mean_calls"),
    )


def canonical_call_types(calls: DataFrame) -> DataFrame:
    """Every raw original-type text with its canonical form and row count."""
    return (
        calls.where(F.col("call_type_original_desc").isNotNull())
        .groupBy(F.col("call_type_original_desc").alias("raw"))
        .agg(F.count("*").alias("row_count"))
        .select("raw", canonical_type(F.col("raw")).alias("canonical"), "row_count")
    )


def _canonical_pair(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {
            "_orig": canonical_type(F.col("call_type_original_desc")),
            "_final": canonical_type(F.col("call_type_final_desc")),
        }
    )


def reclassification_matrix(docs: DataFrame) -> DataFrame:
    """Documents per (canonical original, canonical final) type that differ."""
    pairs = _canonical_pair(docs)
    return (
        pairs.where(F.col("_orig").isNotNull() & F.col("_final").isNotNull() & (F.col("_orig") != F.col("_final")))
        .groupBy(F.col("_orig").alias("original_type"), F.col("_final").alias("final_type"))
        .agg(F.count("*").alias("count"))
    )


def reclassification_rate_by_neighborhood(docs: DataFrame) -> DataFrame:
    """Per neighbourhood, the share of typed calls whose canonical type changed."""
    pairs = _canonical_pair(_with_neighborhood(docs))
    both = F.col("_orig").isNotNull() & F.col("_final").isNotNull()
    return (
        pairs.groupBy("analysis_neighborhood")
        .agg(
            F.count_if(both).alias("calls"),
            F.count_if(both & (F.col("_orig") != F.col("_final"))).alias("changed"),
        )
        .withColumn("rate", F.when(F.col("calls") > 0, F.col("changed") / F.col("calls")))
    )


def _daily_neighborhood_counts(docs: DataFrame) -> DataFrame:
    return (
        _with_neighborhood(docs)
        .groupBy("analysis_neighborhood", _rdate().alias("received_date"))
        .agg(F.count("*").alias("count"))
    )


def calendar_lag_neighborhood_counts(docs: DataFrame, n: int) -> DataFrame:
    """Daily counts per neighbourhood beside the count exactly n days earlier (0 if none)."""
    daily = _daily_neighborhood_counts(docs)
    earlier = daily.select(
        "analysis_neighborhood",
        F.date_add("received_date", n).alias("received_date"),
        F.col("count").alias("count_n_days_earlier"),
    )
    return daily.join(earlier, ["analysis_neighborhood", "received_date"], "left").select(
        "analysis_neighborhood",
        "received_date",
        "count",
        F.coalesce("count_n_days_earlier", F.lit(0)).cast("long").alias("count_n_days_earlier"),
    )


def rolling_7day_neighborhood_counts(docs: DataFrame) -> DataFrame:
    """Per neighbourhood and date with calls: that date's count and the total over
    it and the six calendar days before (a range window on the day number)."""
    daily = _daily_neighborhood_counts(docs).withColumn("_dn", F.unix_date("received_date"))
    w = Window.partitionBy("analysis_neighborhood").orderBy("_dn").rangeBetween(-6, 0)
    return daily.withColumn("count_7d", F.sum("count").over(w)).drop("_dn")


def monthly_call_trend(docs: DataFrame) -> DataFrame:
    """Calls per calendar month and the change from the previous calendar month."""
    monthly = (
        docs.where(F.col("received_datetime").isNotNull())
        .groupBy(F.trunc(F.col("received_datetime").cast("date"), "month").alias("month"))
        .agg(F.count("*").alias("count"))
    )
    prev = monthly.select(
        F.add_months("month", 1).alias("month"), F.col("count").alias("_prev")
    )
    return monthly.join(prev, "month", "left").select(
        "month", "count", (F.col("count") - F.col("_prev")).alias("change")
    )


def weekday_hour_call_profile(docs: DataFrame) -> DataFrame:
    """Calls per weekday (1 Monday .. 7 Sunday) and hour of receipt."""
    return (
        docs.where(F.col("received_datetime").isNotNull())
        .groupBy(
            (F.weekday("received_datetime") + 1).cast("int").alias("weekday"),
            F.hour("received_datetime").cast("int").alias("hour"),
        )
        .agg(F.count("*").alias("count"))
    )


def open_minutes(docs: DataFrame, *keep: str) -> DataFrame:
    """Closed calls (close not before receipt) with `call_type` (canonical) and
    `minutes` from receipt to close, after any `keep` columns."""
    micros = microseconds(F.col("close_datetime")) - microseconds(F.col("received_datetime"))
    return docs.where(
        F.col("close_datetime").isNotNull() & (F.col("close_datetime") >= F.col("received_datetime"))
    ).select(
        *keep,
        canonical_type(F.col("call_type_original_desc")).alias("call_type"),
        (micros / F.lit(60_000_000.0)).alias("minutes"),
    )


def call_resolution_times(docs: DataFrame) -> DataFrame:
    """Per canonical original type: closed calls, mean and max minutes open."""
    return (
        open_minutes(docs)
        .groupBy("call_type")
        .agg(
            F.count("*").alias("calls"),
            F.avg("minutes").alias("mean_minutes"),
            F.max("minutes").alias("max_minutes"),
        )
    )


def resolution_minutes_by_condition(with_weather: DataFrame) -> DataFrame:
    """Per sky condition at the received hour: closed calls, mean and max
    minutes from receipt to close.

    Takes documents already joined to the city hourly weather; calls of hours
    with no observed condition form the NULL group.  A partial aggregate per
    condition runs before the exchange, so one busy condition never gathers
    its rows into a single task.
    """
    return (
        open_minutes(with_weather, "sky_condition")
        .groupBy("sky_condition")
        .agg(
            F.count("*").alias("calls"),
            F.avg("minutes").alias("mean_minutes"),
            F.max("minutes").alias("max_minutes"),
        )
    )


def type_resolution_by_condition(with_weather: DataFrame) -> DataFrame:
    """Per sky condition at the received hour and canonical original type:
    closed calls, mean and max minutes from receipt to close.

    NULL conditions and NULL types are groups of their own.  Counts and sums
    are combined map-side, so a type holding a large share of the calls
    sends one partial row per task to the exchange.
    """
    return (
        open_minutes(with_weather, "sky_condition")
        .groupBy("sky_condition", "call_type")
        .agg(
            F.count("*").alias("calls"),
            F.avg("minutes").alias("mean_minutes"),
            F.max("minutes").alias("max_minutes"),
        )
    )


def sensitive_share_by_neighborhood(docs: DataFrame) -> DataFrame:
    """Per neighbourhood: calls, sensitive calls and their share."""
    return (
        _with_neighborhood(docs)
        .groupBy("analysis_neighborhood")
        .agg(F.count("*").alias("calls"), F.count_if(F.col("sensitive_call")).alias("sensitive"))
        .withColumn("share", F.col("sensitive") / F.col("calls"))
    )


def shared_cad_numbers(raw_calls: DataFrame) -> DataFrame:
    """Dispatch numbers carried by two or more distinct ids, with the ids.

    Distinct (cad, id) pairs are formed first (map-side), and id lists are
    built only for numbers already known to be shared.
    """
    pairs = raw_calls.select("cad_number", "id").distinct()
    shared = pairs.groupBy("cad_number").agg(F.count("*").alias("id_count")).where(F.col("id_count") >= 2)
    return (
        pairs.join(shared, "cad_number", "inner")
        .groupBy("cad_number", "id_count")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )


def late_landing_report(calls: DataFrame) -> DataFrame:
    """Rows and distinct ids per landing delay (folder day minus received date)."""
    return (
        calls.groupBy(F.date_diff("day", _rdate()).cast("int").alias("delay_days"))
        .agg(F.count("*").alias("row_count"), F.count_distinct("id").alias("ids"))
    )


def weather_coverage_gaps(calls: DataFrame, daily: DataFrame) -> DataFrame:
    """Folder days with calls but no reading list ('missing') or an empty one ('empty')."""
    per_day = calls.groupBy("day").agg(F.count("*").alias("calls"))
    lists = daily.select("day", F.size("weather").alias("_n"))
    joined = per_day.join(lists, "day", "left")
    status = F.when(F.col("_n").isNull(), "missing").when(F.col("_n") == 0, "empty")
    return joined.select("day", status.alias("status"), "calls").where(F.col("status").isNotNull())


def station_daily_precip_check(drops: DataFrame) -> DataFrame:
    """Per day and station (from the file name): the daily PRCP total of the
    chosen response beside the sum and count of its hourly HPCP values."""
    chosen = chosen_responses(drops)
    day = F.col("request_start")

    def on_day(kind: str) -> Column:
        return F.filter(
            F.transform("readings", lambda x: x.getField("reading")),
            lambda r: (F.to_date(r.getField("date")) == day) & (r.getField("datatype") == F.lit(kind)),
        )

    hourly = F.filter(F.transform(on_day("HPCP"), lambda r: r.getField("value")), lambda v: v.isNotNull())
    return chosen.select(
        day.alias("day"),
        F.regexp_extract("file_name", r"^precip_(.*)\.json$", 1).alias("station"),
        F.get(on_day("PRCP"), 0).getField("value").alias("daily"),
        F.when(F.size(hourly) > 0, F.aggregate(hourly, F.lit(0.0), lambda a, v: a + v)).alias("hourly_sum"),
        F.size(hourly).cast("long").alias("hours"),
    )


def neighborhood_call_rates(neighborhoods: DataFrame, docs: DataFrame) -> DataFrame:
    """Calls per thousand residents and per square kilometre, per neighbourhood."""
    counts = _with_neighborhood(docs).groupBy(F.col("analysis_neighborhood").alias("name")).agg(
        F.count("*").alias("calls")
    )
    # Counts are per neighbourhood name: a small table after the aggregate.
    joined = neighborhoods.join(counts, "name", "left").withColumn(
        "calls", F.coalesce("calls", F.lit(0)).cast("long")
    )
    return joined.select(
        "nbhd_id",
        "name",
        "calls",
        F.try_divide(F.col("calls") * 1000, F.col("population")).cast("double").alias("per_1000"),
        F.try_divide(F.col("calls"), F.col("area_km2")).alias("per_km2"),
    )
