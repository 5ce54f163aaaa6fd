"""Count the tokens of texts without making them."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormdesk.llm.frames import slices, table, with_columns, with_fields
from stormdesk.llm.pretokens import byte_characters, merge, merge_table, split, units

# Distinct words whose counts a worker remembers between batches.
REMEMBERED = 500_000
BATCH_BYTES = 24 << 20


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """Add the number of tokens that a byte-level BPE vocabulary file gives for each text.

    Each piece of a text starts as single bytes; the neighbours of lowest
    rank are merged until none can be, and the piece has as many tokens as
    bytes less merges. The file is a `tokenizers` JSON file, read on the
    driver. A special token of the file counts as one token wherever its
    string stands in a text. Null and empty texts have no tokens.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = json.load(file)
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
    symbols = {character: n for n, character in enumerate(byte_characters())}
    for left, right in pairs:
        symbols.setdefault(left + right, len(symbols))
    merges = merge_table((symbols[a], symbols[b], n, symbols[a + b]) for n, (a, b) in enumerate(pairs))
    special = [t["content"] for t in model["added_tokens"]]
    shared = docs.sparkSession.sparkContext.broadcast((merges, special))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, marks = shared.value
        counter = _Counter(merges)
        for batch in slices(batches, text, BATCH_BYTES):
            yield with_columns(batch, {count: pa.array(_counts(batch.column(text), counter, marks))})

    return docs.mapInArrow(add, with_fields(docs.schema, [T.StructField(count, T.LongType())]))


class _Counter(dict):
    """Tokens of a stretch of text, by the stretch."""

    def __init__(self, merges: dict[int, int]):
        super().__init__()
        self.merges = merges
        self.pieces: dict[str, int] = {}

    def __missing__(self, stretch: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
            self.pieces.clear()
        tokens = 0
        for piece in split(stretch):
            known = self.pieces.get(piece)
            if known is None:
                symbols = list(piece.encode())
                known = self.pieces[piece] = len(symbols) - merge(symbols, self.merges)
            tokens += known
        self[stretch] = tokens
        return tokens


def _counts(texts: pa.Array, counter: _Counter, marks: list[str]) -> np.ndarray:
    texts = pc.fill_null(texts, "")
    rows, extra = None, np.zeros(len(texts), np.int64)
    holds = np.zeros(len(texts), bool)
    for mark in marks:
        holds |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
    if holds.any():
        # A special token divides the text around it; each part is counted for its row.
        parts, rows = [], []
        for row, value in enumerate(texts.to_pylist()):
            own = [value]
            for mark in marks if holds[row] else ():
                own = [x for part in own for x in part.split(mark)]
            extra[row] = len(own) - 1
            parts += own
            rows += [row] * len(own)
        texts = pa.array(parts, pa.string())
    names, codes, bounds = units(texts)
    each = np.fromiter((counter[name] for name in names), np.int64, len(names))
    total = np.concatenate([[0], np.cumsum(each[codes])])
    counts = total[bounds[1:]] - total[bounds[:-1]]
    if rows is None:
        return counts
    np.add.at(extra, rows, counts)
    return extra


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizers: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of `limit` tokens.

    `tokenizers` is the folder of vocabulary files, TOKENIZER_DIR if not given.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
