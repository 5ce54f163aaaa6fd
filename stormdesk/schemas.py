"""Declared schemas of the landed tables and of the stored documents."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Text columns of a landed call record, in feed order.
CALL_TEXT_COLUMNS = [
    "id",
    "cad_number",
    "received_datetime",
    "entry_datetime",
    "dispatch_datetime",
    "enroute_datetime",
    "onscene_datetime",
    "close_datetime",
    "call_type_original",
    "call_type_original_desc",
    "call_type_final",
    "call_type_final_desc",
    "priority_original",
    "priority_final",
    "agency",
    "disposition",
    "sensitive_call",
    "analysis_neighborhood",
    "police_district",
    "intersection_name",
    "intersection_point",
    "data_as_of",
]

DISPATCH_CALLS = StructType(
    [StructField(c, StringType()) for c in CALL_TEXT_COLUMNS]
    + [
        StructField("landing_day", DateType()),
        StructField("source_file", StringType()),
        StructField("row_in_file", IntegerType()),
    ]
)

WEATHER_DROPS = StructType(
    [
        StructField("drop_id", LongType()),
        StructField("landing_day", DateType()),
        StructField("path", StringType()),
        StructField("file_name", StringType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("request_start", DateType()),
        StructField("request_end", DateType()),
        StructField("http_status", IntegerType()),
        StructField("content", StringType()),
    ]
)

HOURLY_OBSERVATIONS = StructType(
    [
        StructField("station_id", StringType()),
        StructField("obs_time", TimestampNTZType()),
        StructField("temperature_c", DoubleType()),
        StructField("dew_point_c", DoubleType()),
        StructField("humidity_pct", DoubleType()),
        StructField("wind_kph", DoubleType()),
        StructField("sky_condition", StringType()),
        StructField("reported_at", TimestampNTZType()),
    ]
)

CALL_AMENDMENTS = StructType(
    [
        StructField("amend_id", LongType()),
        StructField("call_id", StringType()),
        StructField("cad_number", StringType()),
        StructField("action", StringType()),
        StructField("field_name", StringType()),
        StructField("new_value", StringType()),
        StructField("reading_value", DoubleType()),
        StructField("requested_at", TimestampNTZType()),
        StructField("requested_by", StringType()),
    ]
)

NEIGHBORHOODS = StructType(
    [
        StructField("nbhd_id", LongType()),
        StructField("name", StringType()),
        StructField("police_district", StringType()),
        StructField("area_km2", DoubleType()),
        StructField("population", LongType()),
    ]
)

# One weather reading as the API sends it; `date` is text until parsed.
RAW_READING = StructType(
    [
        StructField("date", StringType()),
        StructField("datatype", StringType()),
        StructField("station", StringType()),
        StructField("attributes", StringType()),
        StructField("value", DoubleType()),
    ]
)

WEATHER_RESPONSE = StructType([StructField("results", ArrayType(RAW_READING))])

# A stored reading: the date is parsed.
READING = StructType(
    [
        StructField("date", TimestampNTZType()),
        StructField("datatype", StringType()),
        StructField("station", StringType()),
        StructField("attributes", StringType()),
        StructField("value", DoubleType()),
    ]
)
WEATHER = ArrayType(READING)

# Columns of a typed call whose types change from the landed text.
TYPED_CALL_TYPES = {
    "received_datetime": TimestampNTZType(),
    "close_datetime": TimestampNTZType(),
    "sensitive_call": BooleanType(),
}

TABLE_SCHEMAS = {
    "dispatch_calls": DISPATCH_CALLS,
    "weather_drops": WEATHER_DROPS,
    "hourly_observations": HOURLY_OBSERVATIONS,
    "call_amendments": CALL_AMENDMENTS,
    "neighborhoods": NEIGHBORHOODS,
}
