"""Find and remove benchmark text in training documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormdesk.llm.frames import cut_lineage, slices, table, unused, with_columns, with_fields
from stormdesk.llm.words import FOLDED, runs, scan

# Benchmark text broadcast at a time; a larger benchmark takes several passes.
BROADCAST_BYTES = 2_000_000
_FIELDS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("item_ids", T.ArrayType(T.StringType())),
    T.StructField("covered", T.BinaryType()),
]


def _phrases(items: list[tuple[str, str | None]], window: int) -> dict[bytes, tuple[str, ...]]:
    """Each run of `window` words, or a whole shorter item, with the items that hold it."""
    found: dict[bytes, set[str]] = {}
    texts = scan(pa.array([text for _, text in items], pa.string()), FOLDED)
    for (item, _), first, last in zip(items, texts.bounds[:-1], texts.bounds[1:]):
        size = min(window, last - first)
        for start in range(first, last - size + 1) if size else ():
            found.setdefault(texts.phrase(start, size), set()).add(item)
    return {phrase: tuple(held) for phrase, held in found.items()}


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Count each document's words that stand inside a benchmark passage.

    Words are lower-cased runs of ASCII letters, digits and other characters.
    The fingerprints of all benchmark windows are broadcast; every window of
    every document is looked up there, and a hit counts only if its words are
    the same. A benchmark larger than `broadcast_bytes` is dealt into parts
    that take one pass over the documents each.

    Adds `n_words`, `n_hit`, `item_ids` (of items found, as sorted text) and
    `covered` (a bit for each word); columns of these names are replaced. A
    null text has no words. Items without words, and null ids, are never
    named, though the words of an item without an id still count as hits.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text"))
    held = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(held // broadcast_bytes) + 1
    out = docs.drop(*[f.name for f in _FIELDS if f.name != text])
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        phrases = _phrases([(r.item, r.text) for r in chosen.toLocalIterator()], window)
        out = _marked(spark, out, text, phrases)
        if parts > 1:
            out = cut_lineage(out)
    return out


def _marked(spark: SparkSession, docs: DataFrame, text: str, phrases: dict[bytes, tuple[str, ...]]) -> DataFrame:
    shared = spark.sparkContext.broadcast(phrases)
    again = "covered" in docs.columns

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        lookups = _lookups(known)
        for batch in slices(batches, text):
            words = scan(batch.column(text), FOLDED)
            hit = np.zeros(len(words.hashes), bool)
            items: list[set[str]] = [set() for _ in range(len(batch))]
            if again:
                for row, (bits, old) in enumerate(zip(batch.column("covered").to_pylist(), batch.column("item_ids").to_pylist())):
                    first, last = words.bounds[row : row + 2]
                    hit[first:last] = np.unpackbits(np.frombuffer(bits, np.uint8), count=last - first)
                    items[row].update(old)
            for size, (bitmap, hashes) in lookups.items():
                found = runs(words.hashes, size)
                at = np.flatnonzero(bitmap[found >> np.uint64(44)])
                at = at[np.isin(found[at], hashes)]
                rows = np.searchsorted(words.bounds, at, "right") - 1
                inside = at + size <= words.bounds[rows + 1]
                for first, row in zip(at[inside].tolist(), rows[inside].tolist()):
                    holders = known.get(words.phrase(first, size))
                    if holders is not None:
                        hit[first : first + size] = True
                        items[row].update(holders)
            total = np.concatenate([[0], np.cumsum(hit)])
            first, last = words.bounds[:-1], words.bounds[1:]
            yield with_columns(batch, {
                "n_words": pa.array(last - first, pa.int64()),
                "n_hit": pa.array(total[last] - total[first], pa.int64()),
                "item_ids": pa.array([sorted(x for x in held if x is not None) for held in items], pa.list_(pa.string())),
                "covered": pa.array([np.packbits(hit[a:b]).tobytes() for a, b in zip(first, last)], pa.binary()),
            })

    return docs.mapInArrow(mark, with_fields(docs.schema, _FIELDS))


def _lookups(phrases: dict[bytes, tuple[str, ...]]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By the number of words: a bitmap over 20 bits of the fingerprints, and the fingerprints."""
    by_size: dict[int, list[bytes]] = {}
    for phrase in phrases:
        by_size.setdefault(phrase.count(b" ") + 1, []).append(phrase)
    out = {}
    for size, group in by_size.items():
        words = scan(pa.array([phrase.decode() for phrase in group]), FOLDED)
        hashes = np.unique(runs(words.hashes, size)[words.bounds[:-1]])
        bitmap = np.zeros(1 << 20, bool)
        bitmap[hashes >> np.uint64(44)] = True
        out[size] = bitmap, hashes
    return out


def is_contaminated(one_in: int = 20) -> Column:
    """True where benchmark passages cover at least one in `one_in` words of a marked document."""
    return (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words"))


def _set_aside(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The documents with columns named like the marks under other names, and the columns that undo this."""
    marks = {f.name for f in _FIELDS}
    names = {c: unused(docs, f"own_{c}") if c.lower() in marks else c for c in docs.columns}
    return docs.withColumnsRenamed(names), [F.col(new).alias(old) for old, new in names.items()]


def remove_contaminated_documents(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Keep the documents that `is_contaminated` clears, with their own columns."""
    held, own = _set_aside(docs)
    return mark_contamination(held, benchmark, **options).where(~is_contaminated()).select(*own)


def remove_contaminated_spans(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """Cut benchmark passages out of the texts and keep all else, white space and marks included."""
    held, own = _set_aside(docs)
    marked = mark_contamination(held, benchmark, text=text, **options)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            words, texts = scan(batch.column(text), FOLDED), batch.column(text).to_pylist()
            for row, bits in enumerate(batch.column("covered").to_pylist()):
                first, last = words.bounds[row : row + 2]
                hit = np.unpackbits(np.frombuffer(bits, np.uint8), count=last - first).astype(bool)
                if hit.any():
                    raw, at, kept = texts[row].encode(), 0, []
                    base = words.edges[row]
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
                    for a, b in edges.reshape(-1, 2):
                        kept.append(raw[at : words.starts[first + a] - base])
                        at = words.ends[first + b - 1] - base
                    texts[row] = b"".join([*kept, raw[at:]]).decode()
            yield with_columns(batch, {text: pa.array(texts, pa.string())})

    kept = [f for f in marked.schema.fields if f.name.lower() != text.lower()]
    schema = T.StructType([*kept, T.StructField(text, T.StringType())])
    return marked.mapInArrow(cut, schema).select(*own)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's share of benchmark words: which items it holds, and whether it is contaminated."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = mark_contamination(docs, table(spark, tables_dir, "benchmark"))
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
