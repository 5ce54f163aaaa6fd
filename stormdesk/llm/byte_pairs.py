"""Encode texts with a byte-level byte-pair vocabulary, and decode the ids again."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormdesk.llm.frames import slices, table, with_columns, with_fields
from stormdesk.llm.pretokens import merge, merge_table, split, units

# Text encoded and ids decoded at a time, and distinct pieces of text that a worker remembers.
BATCH_BYTES = 2 << 20
BATCH_IDS = 1 << 18
REMEMBERED = 600_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte strings of a `tiktoken` vocabulary file and their ranks, which are their ids."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class _Encoder(dict):
    """The ids of a piece of text, as the bytes of an int32 array, by the piece."""

    def __init__(self, ranks: dict[bytes, int], table: dict[int, int]):
        super().__init__()
        self.ranks, self.table = ranks, table
        self.letters = [ranks[bytes([b])] for b in range(256)]

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[piece] = array("i", self.merged(piece.encode())).tobytes()
        return found

    def stretch(self, text: str) -> bytes:
        pieces = split(text)
        return self[pieces[0]] if len(pieces) == 1 else b"".join([self[piece] for piece in pieces])

    def merged(self, word: bytes) -> list[int]:
        """A word of the vocabulary is one token; else its bytes are merged by rank."""
        known = self.ranks.get(word)
        if known is not None:
            return [known]
        letters = self.letters
        symbols = [letters[b] for b in word]
        merge(symbols, self.table)
        return [s for s in symbols if s >= 0]


def _table(ranks: dict[bytes, int]) -> dict[int, int]:
    """Every two tokens that are a token when joined; its rank is also its id."""
    return merge_table(
        (ranks[token[:cut]], ranks[token[cut:]], rank, rank)
        for token, rank in ranks.items()
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    )


def spread(values: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a ragged array one after another, and where each starts and ends."""
    sizes = np.diff(bounds)[rows]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    place = np.repeat(bounds[rows] - ends[:-1], sizes)
    place += np.arange(len(place))
    return values[place], ends


def _encoded(ranks: dict[bytes, int], merges: dict[int, int], batches: Iterator[pa.RecordBatch], text: str, ids: str) -> Iterator[pa.RecordBatch]:
    encoder = _Encoder(ranks, merges)
    for batch in slices(batches, text, BATCH_BYTES):
        names, codes, bounds = units(batch.column(text))
        encoded = [encoder.stretch(name) for name in names]
        starts = np.concatenate([[0], np.cumsum([len(x) // 4 for x in encoded])]).astype(np.int64)
        values, ends = spread(np.frombuffer(b"".join(encoded), np.int32), starts, codes)
        column = pa.ListArray.from_arrays(pa.array(ends[bounds], pa.int32()), pa.array(values, pa.int32()))
        yield with_columns(batch, {ids: column})


def _decoded(ranks: dict[bytes, int], batches: Iterator[pa.RecordBatch], ids: str, decoded: str) -> Iterator[pa.RecordBatch]:
    pieces = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token
    starts = np.concatenate([[0], np.cumsum([len(piece) for piece in pieces])])
    data = np.frombuffer(b"".join(pieces), np.uint8)
    for batch in batches:
        first, sizes = 0, pc.fill_null(pc.list_value_length(batch.column(ids)), 0).to_numpy(zero_copy_only=False)
        total = np.concatenate([[0], np.cumsum(sizes)])
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(total, total[first] + BATCH_IDS, "right")) - 1)
            part = batch.slice(first, last - first)
            values, ends = spread(data, starts, part.column(ids).flatten().to_numpy())
            edges = pa.array(ends[total[first : last + 1] - total[first]], pa.int32())
            buffers = [None, edges.buffers()[1], pa.py_buffer(values)]
            yield with_columns(part, {decoded: pa.BinaryArray.from_buffers(pa.binary(), len(part), buffers)})
            first = last


def _ids_field(name: str) -> T.StructField:
    return T.StructField(name, T.ArrayType(T.IntegerType()))


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of each text as an array of int; a null or empty text has none.

    The distinct stretches of a batch are encoded once and their ids put in
    the place of the stretches; no row is shuffled. Special tokens have no
    meaning here. A column named `ids` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, _table(ranks)))
    schema = with_fields(docs.schema, [_ids_field(ids)])
    return docs.mapInArrow(lambda batches: _encoded(*shared.value, batches, text, ids), schema)


def decode(docs: DataFrame, ranks: dict[bytes, int], ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that each array of ids stands for: the pieces of the vocabulary joined in order.

    Null ids arrays give no bytes. Ids that the vocabulary lacks fail.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    schema = with_fields(docs.schema, [T.StructField(decoded, T.BinaryType())])
    return docs.mapInArrow(lambda batches: _decoded(shared.value, batches, ids, decoded), schema)


def encode_and_decode(
    docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids", decoded: str = "decoded"
) -> DataFrame:
    """Put the token ids and the bytes decoded from them in the place of each text.

    The same as `encode` and then `decode` without the text, but the workers
    hold the vocabulary once and never more than a small part of the ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, _table(ranks)))

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (batch.drop_columns([text]) for batch in _encoded(*shared.value, batches, text, ids))
        return _decoded(shared.value[0], encoded, ids, decoded)

    return docs.mapInArrow(both, with_fields(docs.drop(text).schema, [_ids_field(ids), T.StructField(decoded, T.BinaryType())]))


def encoded_documents(
    spark: SparkSession, docs: DataFrame, tokenizers: str | None = None, vocabulary: str = "byte_bpe_multi_50k.tiktoken"
) -> DataFrame:
    """Tokens of each document, with digests of its ids and of the text decoded from them.

    `tokenizers` is the folder of vocabulary files, TOKENIZER_DIR if not given.
    """
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], vocabulary))
    return encode_and_decode(docs.select("doc_id", "text"), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return the digests of both."""
    return encoded_documents(spark, table(spark, tables_dir, "documents"))
