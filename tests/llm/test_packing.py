"""Cutting and packing of token sequences against the tokenizer library and a piece-by-piece best fit.

All texts and lengths are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from stormdesk.llm import packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [None, "", " \n ", "one", "It's 12,5 A²b d'ÉTÉ", "é İx! ΣΑΣ 漢字 🙂", "a<|endoftext|>b <|x", "\x1c \x1f_a\x85b\xa0c", "Word " * 900, "long" * 3000]


def test_tokens_equal_the_library(spark):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(VOCABULARY)
    docs = spark.createDataFrame([(n, t, "own", 5) for n, t in enumerate(TEXTS * 2)], "doc_id int, text string, label string, piece int")
    found = defaultdict(list)
    for row in packing.token_pieces(docs.repartition(3), VOCABULARY, limit=128).orderBy("doc_id", "piece").collect():
        assert (row.label, row.piece, row.start) == ("own", len(found[row.doc_id]), 128 * len(found[row.doc_id]))
        assert row.length == len(row.tokens) // 4 <= 128
        found[row.doc_id].append(np.frombuffer(row.tokens, "<u4").tolist())
    for n, text in enumerate(TEXTS * 2):
        assert sum(found[n], []) == [*known.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(len(piece) == 128 for piece in found[n][:-1])


def _one_by_one(lengths, capacity, weights):
    """Best fit of single pieces into single sequences."""
    left = []
    for length in sorted(lengths, reverse=True):
        need = np.array([length, 1, length**2])
        fits = [i for i, room in enumerate(left) if (room >= need).all()]
        if not fits:
            left.append(np.array(capacity))
            fits = [len(left) - 1]
        best = min(fits, key=lambda i: (((left[i] - need) * weights / capacity) ** 2).sum())
        left[best] = left[best] - need
    return len(left)


@pytest.mark.parametrize("documents,attention", [(None, None), (3, None), (None, 5000), (4, 4500)])
def test_sequences_keep_every_capacity_and_are_as_few_as_piece_by_piece(spark, documents, attention):
    rng = random.Random(3)
    lengths = [rng.choice([rng.randint(1, 60), rng.randint(1, 12), 60, 7]) for _ in range(600)]
    pieces = spark.createDataFrame([(n, x, "own") for n, x in enumerate(lengths)], "doc_id int, length long, offset string")
    sequences = defaultdict(list)
    for row in packing.pack(pieces.repartition(5), 100, documents, attention).collect():
        sequences[row.sequence_id].append((row.offset, row.length, row.doc_id))
    assert sorted(d for s in sequences.values() for *_, d in s) == list(range(600))
    for held in sequences.values():
        ends = np.cumsum([length for _, length, _ in sorted(held)])
        assert [offset for offset, *_ in sorted(held)] == [0, *ends[:-1]]
        assert ends[-1] <= 100 and len(held) <= (documents or 100)
        assert sum(length**2 for _, length, _ in held) <= (attention or 10_000)
    capacity = np.array([100, documents or 100, attention or 10_000])
    assert len(sequences) == _one_by_one(lengths, capacity, np.array([1, 0.1, 0.1]))


def test_a_plan_for_billions_of_pieces_is_as_short_as_for_hundreds():
    few, many = ({n: count * 5 for n in range(1, 200)} for count in (7, 7 * 10**9))
    rows = [packing.plan(counts, (256, 256, 256**2), (1.0, 0.1, 0.1)) for counts in (few, many)]
    assert len(rows[1]) < 2 * len(rows[0])
    with pytest.raises(ValueError):
        packing.plan(Counter([300]), (256, 256, 256**2), (1.0, 0.1, 0.1))


def test_no_documents_give_no_pieces(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    packed = packing.pack(packing.token_pieces(docs, VOCABULARY))
    assert packed.columns == ["doc_id", "piece", "start", "length", "tokens", "sequence_id", "offset"]
    assert packed.count() == 0
