"""What the feeds sent: fields of landed JSON records, and how reliable early weather readings are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormdesk.operators.parse import usable_responses
from stormdesk.operators.weather import chosen_responses

# What a value's first word in Spark's variant schema is called in JSON; all others are numbers.
_JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array"}


def weather_records(drops: DataFrame) -> DataFrame:
    """The readings of every usable weather response as sent, as (day, record)."""
    sent = F.from_json("content", "results array<variant>").getField("results")
    usable = usable_responses(drops).rows
    return usable.select(F.col("landing_day").alias("day"), F.explode(sent).alias("record"))


def _json_type(value: Column) -> Column:
    word = F.regexp_extract(F.schema_of_variant(value), r"^\w+", 0)
    named = F.when(word == "VOID", F.lit(None))
    for spark_name, name in _JSON_TYPES.items():
        named = named.when(word == spark_name, name)
    return named.otherwise("number")


def field_report(records: DataFrame) -> DataFrame:
    """Each field that any record of a feed has: how often, how often filled, its types and days.

    `records` has the columns feed, day and record (a variant). Records that
    are no JSON objects do not count. A value that is null or empty text is
    not filled.
    """
    objects = records.where(F.schema_of_variant("record").startswith("OBJECT"))
    fields = objects.lateralJoin(records.sparkSession.tvf.variant_explode(F.col("record").outer())).select(
        "feed", "day", F.col("key").alias("field"), _json_type(F.col("value")).alias("type"),
        F.coalesce(F.try_variant_get("value", "$", "string") == "", F.lit(False)).alias("empty"),
    )
    filled = F.col("type").isNotNull() & ~F.col("empty")
    report = fields.groupBy("feed", "field").agg(
        F.count("*").alias("records"),
        F.count_if(filled).alias("filled"),
        F.sort_array(F.collect_set("type")).alias("value_types"),
        F.min(F.when(filled, F.col("day"))).alias("first_day"),
        F.max(F.when(filled, F.col("day"))).alias("last_day"),
    )
    totals = objects.groupBy("feed").agg(F.count("*").alias("total"))
    return report.join(totals, "feed").select(
        "feed", "field", "records", "filled", (F.col("filled") / F.col("total")).alias("share"), "value_types", "first_day", "last_day"
    )


def early_weather_accuracy(drops: DataFrame) -> DataFrame:
    """How the readings of a response's second day differ from those sent a day later, per station and data type.

    A request covers two days, of which daily lists use the first. For each
    file name and day with both responses, readings of that day are compared
    by station, data type and time; if a response repeats one, its first
    value that is not null counts.
    """
    sent = chosen_responses(drops).select("file_name", "request_start", "readings", F.explode(F.array(F.lit(0), F.lit(1))).alias("ahead"))
    both = sent.groupBy("file_name", F.date_add("request_start", F.col("ahead")).alias("day")).agg(
        *[F.first(F.when(F.col("ahead") == ahead, F.col("readings")), ignorenulls=True).alias(name) for ahead, name in ((0, "final"), (1, "early"))]
    ).where("final IS NOT NULL AND early IS NOT NULL")

    def marked(name: str) -> Column:
        return F.transform(name, lambda r: F.struct(F.lit(name).alias("sent"), r["pos"].alias("pos"), r["reading"].alias("reading")))

    def first_value(name: str) -> Column:
        usable = (F.col("sent") == name) & F.col("reading.value").isNotNull()
        return F.min_by("reading.value", F.when(usable, F.col("pos"))).alias(name)

    readings = both.select("file_name", "day", F.explode(F.concat(marked("final"), marked("early"))).alias("r")).select("file_name", "day", "r.*")
    station, datatype, date = (F.col(f"reading.{f}").alias(f) for f in ("station", "datatype", "date"))
    compared = (
        readings.where(F.to_date("reading.date") == F.col("day"))
        .groupBy("file_name", "day", station, datatype, date)
        .agg(first_value("final"), first_value("early"))
        .where("final IS NOT NULL")
    )
    change = F.abs(F.col("final") - F.col("early"))
    return compared.groupBy("station", "datatype").agg(
        F.count("*").alias("readings"),
        F.count_if(F.col("early").isNull()).alias("missing"),
        F.count_if(F.col("early") != F.col("final")).alias("changed"),
        F.avg(change).alias("mean_change"),
        F.max(change).alias("max_change"),
    )
