"""Helpers shared by the corpus operators: input columns, batches and cut lineage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormdesk.sources import store, tables

# Text handled at a time inside a task; scratch arrays take about 40 times as much.
SLICE_BYTES = 2 << 20


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read `<tables_dir>/<name>.parquet`."""
    return tables.read_table(spark, tables_dir, name)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Save `df` in the shared checkpoint folder, so that later steps restart from there.

    The folder is the session's own; where none is set, the library's
    workspace is taken.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{store.workspace(df.sparkSession)}/checkpoints")
    return df.checkpoint()


def saved(df: DataFrame) -> DataFrame:
    """Write `df` as a table in the shared workspace and read it back.

    Unlike after `cut_lineage`, Spark then reads single columns and knows the
    size, so that it sends small tables to all tasks without a shuffle.
    """
    return store.write_version(df, df.sparkSession, "corpus", by_day=False)


def unused(df: DataFrame, name: str) -> str:
    """`name`, with underscores before it until no column of `df` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def sampled(key: str, share: Column | float) -> Column:
    """True for about `share` of all keys, always the same ones; a share of one in billions works too."""
    return F.shiftrightunsigned(F.xxhash64(F.col(key).cast("string")), 11) / F.lit(2.0**53) < share


def with_fields(schema: T.StructType, fields: list[T.StructField]) -> T.StructType:
    """`schema` with `fields` at its end; fields of the same name give way."""
    new = {f.name.lower() for f in fields}
    return T.StructType([f for f in schema.fields if f.name.lower() not in new] + fields)


def with_columns(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch in the order of `with_fields`: old columns, then the new ones."""
    new = {name.lower() for name in columns}
    kept = {n: c for n, c in zip(batch.schema.names, batch.columns) if n.lower() not in new}
    return pa.RecordBatch.from_pydict(kept | columns)


def binary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column one after another, and where each text starts and ends."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one hold about `limit` bytes; a longer text comes alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start = held = 0
        for row, size in enumerate(sizes.tolist()):
            if held and held + size > limit:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < len(batch):
            yield batch.slice(start)
