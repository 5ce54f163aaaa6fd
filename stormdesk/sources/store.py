"""The document store: a Parquet table of documents partitioned by folder day.

Inserts are appended; other changes replace the folders of the days they
touch, and those only. A single writer is assumed. Within a day's files the
documents stand by `_id`, and each file has a Bloom filter of its dispatch
numbers, so a lookup by either reads few of them.

The documents of a day share its reading list, which can be many times as
large as the rest of a document. So a load stores each list once, in a table
beside the documents. These name it in `reading_list`, and in `removed_values`
the values that their own list lacks. Documents may also hold their `weather`
themselves, as inserted ones do.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from stormdesk.functions.readings import without_values

# Target shuffle partitions per day folder when writing day-partitioned tables;
# with many days each task writes few folders, and a very large day is still
# spread over several tasks and files.
PARTITIONS_PER_DAY_DIVISOR = 64
# Upper bound on rows per written file, so one hot day never makes a giant file.
MAX_RECORDS_PER_FILE = 5_000_000


def workspace(spark: SparkSession) -> str:
    """The shared folder for tables the jobs write.

    Every executor must see it, so it is the cluster's `spark.checkpoint.dir`
    (or the context's checkpoint directory) and otherwise a folder in the
    session's warehouse directory; never a machine-local temporary folder.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        conf = jdir.get() if jdir.isDefined() else None
    if not conf:
        conf = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/stormdesk_work"
        if conf.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return conf.rstrip("/")


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, unused folder under the workspace for one written table."""
    return f"{workspace(spark)}/stormdesk/{kind}/{uuid.uuid4().hex}"


def read_documents(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored documents at `path` with all columns ever added, or None when nothing is stored yet."""
    rows = read_rows(spark, path)
    return None if rows is None else with_readings(rows, path)


def read_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """Like `read_documents`, but as stored: shared reading lists are named only."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(path)
    except AnalysisException as error:
        # A store that exists but cannot be read must not pass for an empty one.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _lists_path(path: str) -> str:
    return path.rstrip("/") + "_readings"


def share_readings(docs: DataFrame, lists: DataFrame, path: str) -> DataFrame:
    """Save the daily `lists` beside the store at `path`; returns `docs` naming the list of their day."""
    name = F.concat_ws("/", F.col("day").cast("string"), F.lit(uuid.uuid4().hex))
    saved = lists.select(name.alias("list_name"), F.col("weather").alias("readings"))
    saved.write.mode("append").option("compression", "zstd").parquet(_lists_path(path))
    return docs.withColumns({"reading_list": name, "removed_values": F.lit(None).cast("array<double>")})


def with_readings(rows: DataFrame, path: str, named: bool = False) -> DataFrame:
    """Give rows of the store at `path` their readings as `weather`.

    Only queries that ask for `weather` look the lists up. With `named`, the
    columns that name a shared list stay.
    """
    if "reading_list" not in rows.columns:
        return rows
    lists = rows.sparkSession.read.parquet(_lists_path(path))
    shared = lists.where(F.col("list_name") == F.col("reading_list").outer()).select("readings").scalar()
    found = rows.withColumn("_shared", shared)
    removed, shared = F.col("removed_values"), F.col("_shared")
    weather = F.when(removed.isNull(), shared).otherwise(without_values(shared, removed))
    if "weather" in rows.columns:
        weather = F.coalesce("weather", weather)
    names = [] if named else ["reading_list", "removed_values"]
    kept = [c for c in rows.columns if c not in ("weather", "day", *names)]
    return found.select(*kept, weather.alias("weather"), *[c for c in rows.columns if c == "day"])


def cluster_by_day(df: DataFrame) -> DataFrame:
    """Shuffle rows so each day lands in few tasks before a day-partitioned write.

    Rows are hashed on the day plus a salt taken from a hash of the row key,
    with `shuffle.partitions / 64` salt values (at least two): locally a day
    goes to one or two tasks, on a large cluster a hot day is split over many.
    Without this every task would write one small file into every day folder.
    The partition count is explicit and the salt keeps the exchange distinct
    from an upstream grouping by day; otherwise the optimizer reuses that
    grouping's exchange, adaptive execution coalesces it for a small table,
    and a single task ends up writing every day folder in turn.
    """
    spark = df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    salts = max(2, parts // PARTITIONS_PER_DAY_DIVISOR)
    key = next((c for c in ("_id", "id", "drop_id") if c in df.columns), None)
    basis = F.xxhash64(F.col(key)) if key else F.xxhash64(*[F.col(c) for c in df.columns])
    return df.repartition(parts, "day", F.pmod(basis, F.lit(salts)))


def write_by_day(df: DataFrame, path: str, mode: str, fresh: bool = False, lists: DataFrame | None = None) -> None:
    """Write a table partitioned by day with clustered, size-bounded files.

    With `lists`, each row gets the `weather` that the other columns of
    `lists` name. A reading list is many times as large as the rest of its
    document and shared by thousands of them, so it joins after the shuffle.

    `fresh` marks a write to a new folder that nobody reads before the write
    succeeds; it may then use the faster task-side file commit, since a failed
    attempt leaves only an unused folder.  Appends to a live table keep the
    default job-side commit so readers never see half a batch.
    """
    writer = _day_writer(_clustered(df, lists)).mode(mode).option("partitionOverwriteMode", "static")
    if fresh:
        writer = writer.option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    writer.parquet(path)


def _day_writer(rows: DataFrame) -> DataFrameWriter:
    writer = rows.write.partitionBy("day").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    # The documents of a day repeat its reading list, which this codec stores in little space however long it is.
    writer = writer.option("compression", "zstd")
    if "cad_number" in rows.columns:
        # Adaptive filters are as large as the numbers in a file need.
        writer = writer.option("parquet.bloom.filter.enabled#cad_number", "true").option("parquet.bloom.filter.adaptive.enabled", "true")
    return writer


def _clustered(df: DataFrame, lists: DataFrame | None) -> DataFrame:
    """Rows as they stand in the files of a day-partitioned table; for `lists` see `write_by_day`."""
    order = ["day", "_id"] if "_id" in df.columns else ["day"]
    rows = cluster_by_day(df).sortWithinPartitions(*order)
    if lists is None:
        return rows
    keys = [c for c in lists.columns if c != "weather"]
    # The optimizer drops a sort below a join, but not below a count. So rows are sorted before their lists
    # make them large; the last sort costs nothing, unless the lists are too large to broadcast.
    rows = rows.observe("rows_to_write", F.count(F.lit(1)).alias("rows"))
    kept = [c for c in df.columns if c == "day" or c not in keys]
    return rows.join(lists, keys).select(*kept, "weather").sortWithinPartitions(*order)


def split_lists(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored documents with the number of their reading list in its place, and the lists by number."""
    numbered = docs.select("weather").distinct().withColumn("_list", F.monotonically_increasing_id())
    lists = write_version(numbered, docs.sparkSession, "reading_lists", by_day=False)
    same = F.col("weather").eqNullSafe(F.col("_weather"))
    return docs.join(lists.withColumnRenamed("weather", "_weather"), same).drop("weather", "_weather"), lists


def append_documents(docs: DataFrame, path: str) -> None:
    """Append documents to the store, partitioned by day."""
    write_by_day(docs, path, "append")


def copy_store(spark: SparkSession, source: str, path: str) -> None:
    """Copy the store at `source` to the new folder `path`, file by file and without a shuffle."""
    rows = read_rows(spark, source)
    if "reading_list" in rows.columns:
        spark.read.parquet(_lists_path(source)).write.option("compression", "zstd").parquet(_lists_path(path))
    _day_writer(rows.sortWithinPartitions("day", "_id")).parquet(path)


@contextmanager
def short_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, Spark deletes the shuffled rows of each query as soon as it ends."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote earlier in the same run.

    Only for intermediate tables a job created under `fresh_path` and no
    longer reads; never for paths that came from callers or settings.
    """
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def write_version(
    docs: DataFrame, spark: SparkSession, kind: str = "documents", by_day: bool = True
) -> DataFrame:
    """Write a changed table to a new folder and return it read back.

    Tables with a `day` column are partitioned by it unless `by_day` is
    False.  Reading back cuts the lineage, so later changes start from stored
    data rather than replaying the whole history.
    """
    path = fresh_path(spark, kind)
    if by_day and "day" in docs.columns:
        write_by_day(docs, path, "errorifexists", fresh=True)
    else:
        docs.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def among(days: Iterable[dt.date | None]) -> Column:
    """True for rows whose `day` is one of `days`; a list of them has an entry for each calendar day at most."""
    return F.coalesce(F.col("day").isin([d for d in days if d is not None]), F.lit(None in days))


def days_of(rows: DataFrame) -> set[dt.date | None]:
    return {r.day for r in rows.select("day").distinct().collect()}


@contextmanager
def only_writer(spark: SparkSession, root: str, wait: float = 3600) -> Iterator[None]:
    """Let one run at a time replace folders below `root`; others wait up to `wait` seconds for their turn.

    The run that wrote its name into the lock file has the turn. A run that
    was killed leaves the file behind; the error names it.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/_writer.lock")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    name, end = uuid.uuid4().hex, time.monotonic() + wait
    while not _locked(files, path, name):
        if time.monotonic() > end:
            raise TimeoutError(f"another run holds {path}; delete the file if that run has died")
        time.sleep(0.5)
    try:
        yield
    finally:
        files.delete(path, False)


def _locked(files, path, name: str) -> bool:
    if files.exists(path):
        return False
    try:
        out = files.create(path, False)
        out.writeUTF(name)
        out.close()
        # Not every file system refuses the second of two files made at once; the later name counts.
        time.sleep(0.3)
        held = files.open(path)
        try:
            return held.readUTF() == name
        finally:
            held.close()
    except Py4JJavaError:
        if not files.exists(path):
            raise  # not another run's file, but a folder that cannot be written
        return False


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Save `rows` in the workspace for the time of the block, and give them as read back.

    So a table can be replaced by rows that come from it, and Spark knows
    how large they are.
    """
    spark, path = rows.sparkSession, fresh_path(rows.sparkSession, "staged")
    rows.write.option("compression", "zstd").parquet(path)  # for the reading lists that documents repeat
    yield spark.read.schema(rows.schema).parquet(path)
    remove_own_folder(spark, path)


def replace_days(docs: DataFrame, path: str, days: set[dt.date | None]) -> None:
    """Make `docs` all that the store at `path` holds for `days`; the files of other days stay.

    `docs` are staged rows of these days only: those of other days would
    replace what the store holds for them.
    """
    held = days_of(docs)
    if not held <= days:
        raise ValueError("documents of other days than those to be replaced")
    rows = _clustered(docs, None) if "reading_list" in docs.columns else _clustered(*split_lists(docs))
    _day_writer(rows).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    for day in days - held:
        # Overwriting by days leaves a day without rows as it was, so it is overwritten by itself.
        name = "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
        docs.drop("day").limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/day={name}")


def register_documents(spark: SparkSession, name: str, path: str) -> None:
    """Name a stored documents folder in the catalog as an external table."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
    if _is_partitioned(spark, name):
        spark.sql(f"MSCK REPAIR TABLE {name}")


def save_documents(docs: DataFrame, name: str, lists: DataFrame | None = None) -> None:
    """Store documents as a table that the catalog manages, data included; for `lists` see `write_by_day`."""
    _clustered(docs, lists).write.partitionBy("day").saveAsTable(name)


def _is_partitioned(spark: SparkSession, name: str) -> bool:
    return bool(spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = '# Partition Information'").count())


def drop_documents(spark: SparkSession, name: str) -> None:
    """Drop the named documents table; dropping it again does nothing.

    The data of a table that `save_documents` made goes with it.  A folder
    that was only registered stays with whoever owns it.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
