"""Pack tokenised documents into as few training sequences as possible."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormdesk.llm.byte_pairs import spread
from stormdesk.llm.frames import slices, table, with_columns, with_fields
from stormdesk.llm.order import numbered

BATCH_BYTES = 20 << 20
# Distinct parts of words whose ids a worker remembers between batches.
REMEMBERED = 500_000

# The published word pattern of the vocabulary, for text already in lower case; a vertical tab keeps stretches apart.
_PARTS = regex.compile(r"\v|'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+").findall
# All but Latin text without special tokens, whose characters neither join nor change kind in lower case.
_SPECIAL = r"[^\x{00}-\x{ff}]|<\||\v"


class _Words:
    """Encodes stretches of text; ids are held as the bytes of little-endian 32-bit numbers."""

    def __init__(self, model: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.whole = Tokenizer.from_str(model)
        # Parts in lower case need no further splitting, only the merges.
        self.part = Tokenizer(self.whole.model)
        self.part.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.known = {"\v": b""}

    def encode(self, stretches: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all stretches one after another, where each starts and ends, and each stretch's place among them."""
        odd = pc.match_substring_regex(stretches, _SPECIAL)
        special = odd.to_numpy(zero_copy_only=False)
        place = np.where(special, np.cumsum(special) + (~special).sum(), np.cumsum(~special)) - 1
        rest = self._ids(self.whole, _strings(stretches.filter(odd)))

        text = "\v".join([*_strings(stretches.filter(pc.invert(odd))), ""]).lower()
        parts = pa.array(_PARTS(text), pa.string()).dictionary_encode()
        distinct, codes = _strings(parts.dictionary), parts.indices.to_numpy()
        if len(self.known) > REMEMBERED:
            self.known = {"\v": b""}
        new = [part for part in distinct if part not in self.known]
        self.known.update(zip(new, self._ids(self.part, new)))
        ids, bounds = _joined([self.known[part] for part in distinct])
        ids, ends = spread(ids, bounds, codes)
        ends = ends[1:][codes == distinct.index("\v")] if "\v" in distinct else ends[:0]
        more, bounds = _joined(rest)
        return np.concatenate([ids, more]), np.concatenate([[0], ends, bounds[1:] + len(ids)]), place

    @staticmethod
    def _ids(tokenizer, texts: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _strings(texts: pa.Array) -> list[str]:
    """The same as `to_pylist`, several times as fast."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def _joined(ids: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.cumsum([0, *map(len, ids)], dtype=np.int64) // 4
    return np.frombuffer(b"".join(ids), np.uint32), bounds


def token_pieces(docs: DataFrame, tokenizer: str, limit: int = 2048, end: int = 0, text: str = "text") -> DataFrame:
    """The tokens of each text and the id `end`, cut into pieces of `limit` tokens where there are more.

    Returns a row for each piece with the other columns of its document,
    `piece` (from 0), `start` (tokens of the document before it), `length`
    and `tokens`, the ids as little-endian unsigned 32-bit numbers. Columns of
    these names are replaced. A null or empty text gives one piece that holds
    only `end`. `tokenizer` is a `tokenizers` JSON file of lower-case words
    that end at white space, read by the driver and by the workers' copies of
    it; words are encoded once for each batch.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    fields = [T.StructField(n, t) for n, t in (("piece", T.IntegerType()), ("start", T.LongType()), ("length", T.LongType()), ("tokens", T.BinaryType()))]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words(model.value)
        for batch in slices(batches, text, BATCH_BYTES):
            # White space only separates words, so texts are cut at blanks and each stretch is encoded once.
            stretches = pc.split_pattern(pc.replace_substring(pc.fill_null(batch.column(text), ""), "\n", " "), " ")
            bounds = stretches.offsets.to_numpy().astype(np.int64)
            bounds -= bounds[0]
            coded = stretches.flatten().dictionary_encode()
            ids, starts, place = words.encode(coded.dictionary)
            values, ends = spread(ids, starts, place[coded.indices.to_numpy()])
            closes = ends[bounds[1:]]
            values = np.insert(values, closes, end)
            sizes = np.diff(ends[bounds]) + 1
            count = -(-sizes // limit)
            row = np.repeat(np.arange(len(batch)), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            length = np.minimum(limit, sizes[row] - piece * limit)
            edges = pa.array(4 * np.concatenate([[0], np.cumsum(length)]), pa.int32())
            tokens = pa.BinaryArray.from_buffers(pa.binary(), len(row), [None, edges.buffers()[1], pa.py_buffer(values.astype("<u4"))])
            others = batch.select([n for n in batch.schema.names if n != text])
            held = others.take(pa.array(row)) if others.num_columns else pa.RecordBatch.from_pydict({"piece": pa.array(piece)})
            yield with_columns(held, {
                "piece": pa.array(piece, pa.int32()), "start": pa.array(piece * limit, pa.int64()),
                "length": pa.array(length, pa.int64()), "tokens": tokens,
            })

    return docs.mapInArrow(cut, with_fields(docs.drop(text).schema, fields))


def plan(counts: dict[int, int], capacity: tuple[int, int, int], weights: tuple[float, float, float]) -> np.ndarray:
    """Best fit for `counts[length]` pieces, the longest first, into sequences with three capacities.

    A piece takes its length in tokens, one of the places for documents, and
    the square of its length in attention. Of the sequences where it fits on
    all three counts, it goes to the one with the least left, measured by the
    weighted norm of the remaining shares; if it fits in none, to a new one.

    Pieces of one length are alike, and so are sequences with the same left.
    They are handled together, so the work depends on the capacity and not on
    the number of pieces. Returns rows (first, sequence, each, offset,
    length): from place `first` in the order of length, sequences from
    `sequence` on get `each` pieces, the first at `offset`.
    """
    full = np.array(capacity, np.int64)
    scale = np.array(weights) / full
    # Groups of sequences with the same left: what is left, the first sequence, and how many.
    left, first, many = np.zeros((64, 3), np.int64), np.zeros(64, np.int64), np.zeros(64, np.int64)
    used = place = opened = 0
    rows = []
    for length in sorted(counts, reverse=True):
        need, waiting = np.array([length, 1, length * length]), counts[length]
        if (need > full).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity")
        while waiting:
            fits = np.flatnonzero((left[:used] >= need).all(axis=1) & (many[:used] > 0))
            if len(fits):
                group = fits[np.argmin((((left[fits] - need) * scale) ** 2).sum(axis=1))]
                room, sequence, free = left[group].copy(), first[group], many[group]
            else:
                group, room, sequence, free = None, full, opened, waiting
            each = min(waiting, int((room // need).min()))
            taken = min(int(free), waiting // each)
            rows.append((place, sequence, each, full[0] - room[0], length))
            place, waiting = place + taken * each, waiting - taken * each
            if group is None:
                opened += taken
            else:
                first[group] += taken
                many[group] -= taken
            if used == len(many):
                held = np.flatnonzero(many)
                left, first, many = (np.concatenate([x[held], np.zeros_like(x)]) for x in (left, first, many))
                used = len(held)
            left[used], first[used], many[used] = room - each * need, sequence, taken
            used += 1
    return np.array(rows, np.int64).reshape(-1, 5)


def pack(
    pieces: DataFrame, tokens: int = 2048, documents: int | None = None, attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1),
) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with a `length`: where each stands, without gaps.

    A sequence holds `tokens` tokens at most, `documents` pieces, and pieces
    whose squared lengths sum up to `attention`; without a value, the last two
    never bind. See `plan` for the choice. Only the number of pieces of each
    length reaches the driver. Pieces are numbered by length on the executors
    and find their sequence by that number. Columns of these two names are
    replaced; an empty table gives no rows.
    """
    packed = pieces.select(F.struct("*").alias("row"), F.col("length"), (-F.col("length")).alias("order"))
    placed = numbered(packed, "order").select("row", "length", "place")
    counts = dict(placed.groupBy("length").count().collect())
    capacity = (tokens, documents or tokens, attention or tokens * tokens)
    shared = pieces.sparkSession.sparkContext.broadcast(plan(counts, capacity, weights))

    @F.pandas_udf("sequence_id long, offset long")
    def find(place):
        import pandas as pd

        first, sequence, each, offset, length = shared.value.T
        at = np.searchsorted(first, place.to_numpy(), "right") - 1
        after = place.to_numpy() - first[at]
        return pd.DataFrame({"sequence_id": sequence[at] + after // each[at], "offset": offset[at] + after % each[at] * length[at]})

    own = [F.col(f"row.`{c}`").alias(c) for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    return placed.withColumn("found", find("place")).select(*own, "found.sequence_id", "found.offset")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None, limit: int = 2048) -> DataFrame:
    """Every document's pieces and their places in sequences of `limit` tokens.

    `tokenizers` is the folder of vocabulary files, TOKENIZER_DIR if not given.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    pieces = token_pieces(docs, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), limit)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32")), limit)
