"""Remove passages that stand in more than one place of a corpus."""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormdesk.llm.frames import slices, table, unused, with_columns, with_fields
from stormdesk.llm.words import SPACED, Words, runs, scan

# Text of the documents that share one automaton.
SHARD_BYTES = 8 << 20
_SENT = "shard int, range int, hashes binary, bits binary"
_RETURNED = "shard int, range int, bits binary"
# Places in a shard; the other bits of a fingerprint order the phrases.
_PLACE = np.uint64((1 << 28) - 1)


def _scanned(held: pa.Table, text: str, order: str) -> tuple[pa.RecordBatch, Words]:
    """A shard's rows in a fixed order, and their words, scanned part by part to bound scratch memory."""
    rows = held.sort_by(order).combine_chunks().to_batches()[0]
    parts, words, size = [], 0, 0
    for batch in slices(iter([rows]), text):
        part = scan(batch.column(text), SPACED)
        parts.append((part.hashes, part.starts + size, part.ends + size, part.bounds[1:] + words, part.edges[1:] + size, part.data))
        words += len(part.hashes)
        size += len(part.data)
    hashes, starts, ends, bounds, edges, data = (np.concatenate(x) for x in zip(*parts))
    return rows, Words(hashes, starts, ends, np.append(0, bounds), np.append(0, edges), data)


def _inside(words: Words, size: int) -> np.ndarray:
    """True at each word from which `size` words follow in the same text, itself counted."""
    left = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(len(words.hashes))
    return left >= size


def _phrases(words: Words, size: int, window: int) -> np.ndarray:
    """Where the phrase of smallest fingerprint starts in each window; each place once.

    Equal windows choose the same phrase, so a window that recurs has a
    phrase that recurs. About one word in eight or nine starts a chosen phrase.
    """
    found = runs(words.hashes, size)
    places = np.arange(len(found), dtype=np.uint64)
    # The place stands in the low bits: of equal phrases, the first is chosen.
    lowest = (found & ~_PLACE) | places
    width, span = 1, window - size + 1
    while 2 * width <= span:
        lowest = np.minimum(lowest[:-width], lowest[width:]) if len(lowest) > width else lowest[:0]
        width *= 2
    rest = span - width
    if rest:
        lowest = np.minimum(lowest[:-rest], lowest[rest:]) if len(lowest) > rest else lowest[:0]
    valid = _inside(words, window)[: len(lowest)]
    return np.unique(lowest[valid] & _PLACE).astype(np.int64)


def _cuts(distinct: np.ndarray, ranges: int) -> np.ndarray:
    """Where each range of fingerprints starts and ends."""
    inner = np.array([(r << 64) // ranges for r in range(1, ranges)], np.uint64)
    return np.concatenate([[0], np.searchsorted(distinct, inner), [len(distinct)]])


def _sent(shard: int, hashes: np.ndarray, ranges: int) -> pa.Table:
    """The distinct fingerprints of a shard by range, with a bit for those it has more than once."""
    distinct, times = np.unique(hashes, return_counts=True)
    cuts = _cuts(distinct, ranges)
    held = np.flatnonzero(np.diff(cuts))
    return pa.table({
        "shard": pa.array(np.full(len(held), shard), pa.int32()),
        "range": pa.array(held, pa.int32()),
        "hashes": pa.array([distinct[cuts[r] : cuts[r + 1]].tobytes() for r in held], pa.binary()),
        "bits": pa.array([np.packbits(times[cuts[r] : cuts[r + 1]] > 1).tobytes() for r in held], pa.binary()),
    })


def _recurring(sent: DataFrame) -> DataFrame:
    """For each shard and range: a bit for each fingerprint, set if it stands in more than one place.

    A shard sends each fingerprint once, however often it has it, so even the
    commonest passage arrives as often as there are shards, and a range holds
    about as much as a shard. Rows without fingerprints pass as they are,
    with range -1.
    """

    def count(held: pa.Table) -> pa.Table:
        hashes = [None if x is None else np.frombuffer(x, np.uint64) for x in held.column("hashes").to_pylist()]
        every = np.sort(np.concatenate([np.empty(0, np.uint64), *(h for h in hashes if h is not None)]))
        common = np.unique(every[1:][every[1:] == every[:-1]])
        ranges, bits = held.column("range").to_pylist(), held.column("bits").to_pylist()
        for row, own in enumerate(hashes):
            if own is None:
                ranges[row] = -1
            elif len(common):
                at = np.minimum(np.searchsorted(common, own), len(common) - 1)
                bits[row] = (np.frombuffer(bits[row], np.uint8) | np.packbits(common[at] == own)).tobytes()
        return pa.table({"shard": held.column("shard"), "range": pa.array(ranges, pa.int32()), "bits": pa.array(bits, pa.binary())})

    return sent.groupBy("range").applyInArrow(count, _RETURNED)


def _returned(hashes: np.ndarray, known: pa.Table, ranges: int) -> np.ndarray:
    """True for each fingerprint that recurs, from the bits that came back for the distinct ones."""
    distinct, place = np.unique(hashes, return_inverse=True)
    cuts, recurs = _cuts(distinct, ranges), np.zeros(len(distinct), bool)
    for number, bits in zip(known.column("range").to_pylist(), known.column("bits").to_pylist()):
        if number >= 0:
            first, last = cuts[number : number + 2]
            recurs[first:last] = np.unpackbits(np.frombuffer(bits, np.uint8), count=last - first)
    return recurs[place]


def _occurrences(words: Words, phrases: np.ndarray, size: int) -> np.ndarray:
    """Every place where one of the phrases starts, found by an automaton over the shard's words.

    The automaton searches the branches of a node one by one, so each word is
    spelt with a few digits and no node has more than 64 branches. The digits
    of each position have values of their own, so only whole words match.
    """
    distinct, codes = np.unique(words.hashes, return_inverse=True)
    digits = 1
    while 64**digits < len(distinct):
        digits += 1
    spelt = np.stack([(codes >> (6 * k) & 63) + 64 * k for k in range(digits)], axis=1).astype(np.int16).ravel()
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
    for start in phrases.tolist():
        automaton.add_word(tuple(spelt[digits * start : digits * (start + size)].tolist()))
    if not len(automaton):
        return np.empty(0, np.int64)
    automaton.make_automaton()
    ends = np.fromiter((end for end, _ in automaton.iter(tuple(spelt.tolist()))), np.int64)
    return ends // digits - size + 1


def _spans(starts: np.ndarray, ends: np.ndarray, count: int) -> np.ndarray:
    """True at each place from a start up to its end."""
    change = np.bincount(starts, minlength=count + 1) - np.bincount(ends, minlength=count + 1)
    return np.cumsum(change)[:count] > 0


def remove_repeats(
    docs: DataFrame, text: str = "text", window: int = 35, n_words: str = "n_words", n_removed: str = "n_removed", shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove each word that lies in `window` consecutive words found in more than one place.

    Words stand between ASCII white space. Every place counts, in the same
    document too, and all are judged on the texts as given, so no copy of a
    passage is kept.

    Documents are dealt into shards. First, phrases that stand for the
    windows are counted over all shards. Each shard then builds an automaton
    of its recurring phrases and runs all its documents through it; only
    windows around an occurrence are counted, again over all shards. Those
    found more than once go.

    A text that loses nothing stays as it is; else the stretches between
    removed passages are joined by one space. A null text stays null. Adds
    the number of words before and of those removed; columns of these names
    are replaced.
    """
    size = max(1, window // 3)
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = int(total // shard_bytes) + 1
    row, dealt_to = unused(docs, "row"), unused(docs, "shard")
    # Maps have no hash; rows that differ in nothing else may stand in any order.
    number = F.xxhash64(*[F.col(f.name) for f in docs.schema if "map<" not in f.dataType.simpleString()])
    rows = docs.withColumns({row: number, dealt_to: F.pmod(number, F.lit(shards)).cast("int")}).groupBy(dealt_to)

    def phrases(held: pa.Table) -> pa.Table:
        _, words = _scanned(held, text, row)
        return _sent(held.column(dealt_to)[0].as_py(), runs(words.hashes, size)[_phrases(words, size, window)], shards)

    def windows(held: pa.Table, known: pa.Table) -> pa.Table:
        if not len(held):
            return pa.table({"shard": [], "range": [], "hashes": [], "bits": []}, _schema(_SENT))
        shard = held.column(dealt_to)[0].as_py()
        _, words = _scanned(held, text, row)
        starts = _phrases(words, size, window)
        chosen = runs(words.hashes, size)[starts]
        # One place stands for each recurring phrase; the automaton finds the others.
        _, first = np.unique(chosen, return_index=True)
        found = _occurrences(words, starts[first[_returned(chosen, known, shards)[first]]], size)
        found = found[_inside(words, size)[found]]
        near = _spans(np.maximum(found + size - window, 0), found + 1, len(words.hashes)) & _inside(words, window)
        sent = _sent(shard, runs(words.hashes, window)[np.flatnonzero(near)] if near.any() else np.empty(0, np.uint64), shards)
        note = {"shard": [shard], "range": [shard], "hashes": [None], "bits": [np.packbits(near).tobytes()]}
        return pa.concat_tables([sent, pa.table(note, _schema(_SENT))])

    def remove(held: pa.Table, known: pa.Table) -> pa.Table:
        if not len(held):
            return _schema_of(held).empty_table()
        rows, words = _scanned(held, text, row)
        count = len(words.hashes)
        note = next(b for r, b in zip(known.column("range").to_pylist(), known.column("bits").to_pylist()) if r < 0)
        near = np.flatnonzero(np.unpackbits(np.frombuffer(note, np.uint8), count=count))
        twice = near[_returned(runs(words.hashes, window)[near], known, shards)] if len(near) else near
        gone = _spans(twice, twice + window, count)
        before = np.append(0, np.cumsum(gone))
        removed = before[words.bounds[1:]] - before[words.bounds[:-1]]
        texts = rows.column(text)
        if removed.any():
            values = texts.to_pylist()
            for k in np.flatnonzero(removed).tolist():
                first, last = words.bounds[k : k + 2]
                edges = np.flatnonzero(np.diff(np.concatenate([[True], gone[first:last], [True]]))).reshape(-1, 2) + first
                values[k] = b" ".join(words.data[words.starts[a] : words.ends[b - 1]].tobytes() for a, b in edges).decode()
            texts = pa.array(values, pa.string())
        new = {text: texts, n_words: pa.array(np.diff(words.bounds), pa.int64()), n_removed: pa.array(removed, pa.int64())}
        return pa.Table.from_batches([with_columns(rows, new)]).drop_columns([row, dealt_to]).select(names)

    def _schema_of(held: pa.Table) -> pa.Schema:
        counts = [pa.field(n_words, pa.int64()), pa.field(n_removed, pa.int64())]
        kept = [f for f in held.schema if f.name in names and f.name not in (n_words, n_removed)]
        return pa.schema(kept + counts)

    schema = with_fields(docs.schema, [T.StructField(n_words, T.LongType()), T.StructField(n_removed, T.LongType())])
    names = schema.names
    recurring = _recurring(rows.applyInArrow(phrases, _SENT))
    near = rows.cogroup(recurring.groupBy("shard")).applyInArrow(windows, _SENT)
    return rows.cogroup(_recurring(near).groupBy("shard")).applyInArrow(remove, schema)


def _schema(text: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in text.split(", "))])


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands elsewhere too, with a digest of the words that are left."""
    found = remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))
