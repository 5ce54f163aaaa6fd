"""SimHash fingerprints of texts, and groups of texts whose fingerprints nearly agree."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormdesk.llm.components import components
from stormdesk.llm.frames import cut_lineage, slices, table, unused, with_columns, with_fields
from stormdesk.sources import store

# Fingerprints of one posting list that are compared with each other at a time.
COMPARED = 2048
# Words hashed before their bits are counted.
COUNTED = 1 << 16


def _fingerprint(text: bytes, shingle: int) -> int:
    """A bit is set where more than half of the shingles' hashes have it set."""
    words = text.lower().split()
    if not words:
        return 0
    joined = [b" ".join(words)] if len(words) < shingle else map(b" ".join, zip(*(words[k:] for k in range(shingle))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(x, 42) for x in joined), ">u8", max(1, len(words) - shingle + 1))
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), COUNTED):
        bits = np.unpackbits(hashes[first : first + COUNTED].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3, fingerprint: str = "simhash") -> DataFrame:
    """Add the 64-bit SimHash of each text as a long.

    Words stand between ASCII white space, with A-Z in lower case; shingles
    keep their repeats. A text of fewer words is one shingle; a null text or
    one without words has fingerprint 0.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            texts = pc.fill_null(batch.column(text), "").cast(pa.binary())
            found = np.fromiter((_fingerprint(x.as_py(), shingle) for x in texts), np.uint64, len(texts))
            yield with_columns(batch, {fingerprint: pa.array(found.view(np.int64))})

    return docs.mapInArrow(add, with_fields(docs.schema, [T.StructField(fingerprint, T.LongType())]))


def _covering(distance: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any two fingerprints within `distance` bits agree on one of them.

    Fingerprints that differ in d bits agree on 8 - d of their 8 bytes at
    least. The positions are dealt into few large parts; among 8 - d
    positions some part has its share, and all sets of that share are taken.
    """
    matches = 8 - distance
    parts = 2 if matches > 2 else 1
    share = -(-matches // parts)
    width = 8 // parts
    return [c for part in range(parts) for c in combinations(range(part * width, (part + 1) * width), share)]


def _links(values: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that join all fingerprints of a posting list which links within `distance` bits would join.

    Each fingerprint is linked to one earlier one of its group at most, so a
    large group of near copies gives as many links as members, not as pairs.
    Shared bytes are tallied for each pair; only pairs that reach the number
    which near fingerprints must share are verified bit by bit.
    """
    group, bits = np.arange(len(values)), values.view(np.uint64)

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    split = values.view(np.uint8).reshape(-1, 8)
    for first in range(0, len(values), COMPARED):
        for second in range(first, len(values), COMPARED):
            left, right = split[first : first + COMPARED], split[second : second + COMPARED]
            shared = np.zeros((len(left), len(right)), np.uint8)
            for position in range(8):
                shared += left[:, None, position] == right[None, :, position]
            a, b = np.nonzero(shared >= 8 - distance)
            a, b = a + first, b + second
            near = (a < b) & (np.bitwise_count(bits[a] ^ bits[b]) <= distance)
            for i, j in zip(a[near].tolist(), b[near].tolist()):
                x, y = top(i), top(j)
                if x != y:
                    group[max(x, y)] = min(x, y)
                    yield i, j


def near_links(values: DataFrame, distance: int = 3, fingerprint: str = "simhash") -> DataFrame:
    """Links (a, b) between distinct fingerprints, which connect all that lie within `distance` bits of each other.

    An inverted index holds each fingerprint under some of its bytes and
    their positions. A posting list by a single byte would hold a 256th of
    all fingerprints, so each list asks for several bytes at once, chosen so
    that every near pair still meets. `distance` is 7 at most.
    """
    if not 0 <= distance <= 7:
        raise ValueError("distance must lie between 0 and 7")
    value, keys = F.col("value"), []
    for number, positions in enumerate(_covering(distance)):
        mask = sum(0xFF << (8 * p) for p in positions)
        keys.append(F.struct(F.lit(number).alias("list"), value.bitwiseAND(F.lit(mask - (mask >> 63 << 64))).alias("bytes")))
    posted = values.select(F.col(fingerprint).alias("value")).distinct().select("value", F.explode(F.array(*keys)).alias("key"))
    lists = posted.select("value", "key.list", "key.bytes").repartition("list", "bytes").sortWithinPartitions("list", "bytes")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _whole_lists(batches):
            pairs = [(held[i], held[j]) for i, j in _links(held, distance)]
            if pairs:
                a, b = np.array(pairs, np.int64).T
                yield pa.RecordBatch.from_pydict({"a": pa.array(a), "b": pa.array(b)})

    return lists.mapInArrow(join, "a long, b long").distinct()


def _whole_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The fingerprints of each posting list with two or more, from rows sorted by list."""
    kept: list[np.ndarray] = []
    last = None
    for batch in batches:
        value, number, key = (batch.column(n).to_numpy() for n in ("value", "list", "bytes"))
        if not len(value):
            continue
        cuts = np.flatnonzero((np.diff(number) != 0) | (np.diff(key) != 0)) + 1
        if last is not None and last != (number[0], key[0]):
            if sum(map(len, kept)) > 1:
                yield np.concatenate(kept)
            kept = []
        edges = [0, *cuts.tolist(), len(value)]
        for first, end in zip(edges, edges[1:]):
            kept.append(value[first:end])
            if end < len(value):
                if sum(map(len, kept)) > 1:
                    yield np.concatenate(kept)
                kept = []
        last = number[-1], key[-1]
    if sum(map(len, kept)) > 1:
        yield np.concatenate(kept)


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """The fingerprint of each document and the smallest key that links of near fingerprints reach from it.

    Returns `key`, `simhash` and `component_id`, a row for each document.
    Equal fingerprints count once in the search, so exact copies cost no more
    than one row each. A null key is never the name of a component that has
    another key.
    """
    hashed = cut_lineage(fingerprints(docs.select(key, text), text, shingle).select(key, "simhash"))
    classes = hashed.groupBy("simhash").agg(F.min(key).alias("first"))
    links = near_links(classes, distance)
    joined = components(links)
    named = classes.join(joined, classes.simhash == joined.node, "left").select(
        "simhash", "first", F.coalesce("component", "simhash").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = named.join(smallest, "component").select("simhash", "component_id")
    return hashed.join(ids, "simhash").select(key, "simhash", "component_id")


def keep_first(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest key.

    Rows are numbered and stored with their numbers first, so that one of
    several rows with the same key stays. A null key comes after all others.
    """
    row, place = unused(docs, "row"), unused(docs, "place")
    numbered = store.write_version(docs.withColumn(row, F.monotonically_increasing_id()), docs.sparkSession, "numbered", by_day=False)
    order = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.col(row).alias("row"))
    found = near_duplicates(numbered.withColumn(place, order), place, **options)
    first = found.where(F.col(place) == F.col("component_id")).select(F.col(f"{place}.row").alias(row))
    return numbered.join(first, row, "left_semi").select(*docs.columns)


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal and the smallest id of its group of near duplicates."""
    found = near_duplicates(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
