"""Scans of the landed tables with declared schemas.

Reading with a declared schema keeps a drifting feed from silently changing
column types, and lets Parquet prune columns and push filters into the scan.
"""

from pyspark.sql import DataFrame, SparkSession

from stormdesk.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table from `<tables_dir>/<name>.parquet`."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def dispatch_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dispatch_calls")


def weather_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_drops")


def hourly_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hourly_observations")


def call_amendments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "call_amendments")


def neighborhoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "neighborhoods")
