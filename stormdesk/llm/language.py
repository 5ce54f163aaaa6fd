"""Predict the language of texts by unigram pieces, summed over all ways to divide a word."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormdesk.llm.frames import sampled, slices, table, with_columns, with_fields

BATCH_BYTES = 16 << 20
# Characters of a word whose divisions are summed at a time. Learning takes longer words in parts of this size.
BLOCK = 24
# Words whose divisions are summed at a time.
WORDS_AT_ONCE = 20_000
UNKNOWN = "und"
_NOT_LETTERS = regex.compile(r"\P{L}+")


def read_pieces(path: str) -> list[str]:
    """The pieces of a `sentencepiece` model file that hold letters only, word starts included."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.vocab_size())}
    return sorted(p for p in pieces if p.strip("▁") and not _NOT_LETTERS.search(p.lstrip("▁")))


def _characters(words: list[str]) -> np.ndarray:
    """Words of one length as rows of character numbers."""
    return np.array(words, f"<U{len(words[0])}").view(np.uint32).reshape(len(words), -1).astype(np.uint64)


def _extended(state: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """Fingerprints of character runs after one more character each."""
    state = (state + characters + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return state ^ (state >> np.uint64(29))


class Lattice:
    """Finds the pieces inside words; the last piece number stands for a character without a piece."""

    def __init__(self, pieces: list[str]):
        self.longest = max(map(len, pieces))
        self.size = len(pieces) + 1
        hashes = np.zeros(len(pieces), np.uint64)
        for part, group in _by_length(pieces):
            for column in _characters(group).T:
                hashes[part] = _extended(hashes[part], column)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.first_bits = np.zeros(1 << 20, bool)
        self.first_bits[hashes >> np.uint64(44)] = True

    def pieces(self, words: list[str]) -> dict[tuple[int, int], np.ndarray]:
        """By start and end: the piece that each word of one length holds there, or -1."""
        characters = _characters(words)
        width, found = characters.shape[1], {}
        for start in range(width):
            state = np.zeros(len(words), np.uint64)
            for end in range(start + 1, min(width, start + self.longest) + 1):
                state = _extended(state, characters[:, end - 1])
                number = np.full(len(words), self.size - 1 if end == start + 1 else -1, np.int32)
                maybe = np.flatnonzero(self.first_bits[state >> np.uint64(44)])
                at = np.minimum(np.searchsorted(self.hashes, state[maybe]), len(self.hashes) - 1)
                known = self.hashes[at] == state[maybe]
                number[maybe[known]] = self.order[at[known]]
                if end == start + 1 or known.any():
                    found[start, end] = number
        return found


def forward(
    found: dict[tuple[int, int], np.ndarray], odds: np.ndarray, count: int, width: int, known: np.ndarray | None = None
) -> np.ndarray:
    """The probability of all divisions of each word's first characters, by length, word and language.

    `known` are the sums that the characters before have led to.
    """
    sums = np.zeros((width + 1, count, odds.shape[1]))
    if known is None:
        sums[0] = 1
    else:
        sums[: len(known)] = known
    for (start, end), number in sorted(found.items(), key=lambda x: x[0][1]):
        sums[end] += sums[start] * odds[number]
    return sums


def word_logs(lattice: Lattice, words: list[str], odds: np.ndarray) -> np.ndarray:
    """The logarithm of each word's probability by language, over all its divisions. The words have one length.

    A long word is read block by block. A piece may reach into the next
    block, so the sums that lie beyond a block are handed on to it; they are
    scaled, as they would otherwise become too small for a number.
    """
    width, sums, logs = len(words[0]), None, np.zeros((len(words), odds.shape[1]))
    for first in range(0, width, BLOCK):
        size = min(BLOCK, width - first)
        reach = min(width - first, size + lattice.longest - 1)
        found = lattice.pieces([word[first : first + reach] for word in words])
        found = {at: number for at, number in found.items() if at[0] < size}
        sums = forward(found, odds, len(words), reach, sums)[size:]
        scale = np.maximum(sums.max(axis=0), 1e-300)
        sums, logs = sums / scale, logs + np.log(scale)
    return logs + np.log(np.maximum(sums[0], 1e-300))


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Words of one length together, with their places."""
    sizes = np.array([len(w) for w in words])
    for size in np.unique(sizes).tolist():
        places = np.flatnonzero(sizes == size)
        for first in range(0, len(places), WORDS_AT_ONCE):
            part = places[first : first + WORDS_AT_ONCE]
            yield part, [words[i] for i in part.tolist()]


def fit(lattice: Lattice, words: list[str], counts: np.ndarray, rounds: int = 3, smoothing: float = 0.1) -> np.ndarray:
    """Piece probabilities by language, from how often each language has each word.

    Expectation maximisation: every division of a word counts by its share of
    the word's probability. The last row of the result is zero and stands for
    no piece.
    """
    odds = np.full((lattice.size + 1, counts.shape[1]), 1 / lattice.size)
    odds[-1] = 0
    groups = [(part, lattice.pieces(group), len(group[0])) for part, group in _by_length(words)]
    for _ in range(rounds):
        seen = np.full_like(odds, smoothing)
        for part, found, width in groups:
            before = forward(found, odds, len(part), width)
            after = np.zeros_like(before)
            after[width] = counts[part] / np.maximum(before[width], 1e-300)
            for (start, end), number in sorted(found.items(), key=lambda x: -x[0][0]):
                after[start] += after[end] * odds[number]
            for (start, end), number in found.items():
                share = before[start] * odds[number] * after[end]
                for language in range(counts.shape[1]):
                    seen[:, language] += np.bincount(number % len(seen), share[:, language], len(seen))
        seen[-1] = 0
        odds = seen / seen.sum(axis=0)
    return odds


def _words(text: str) -> list[str]:
    """A stretch of text as lower-case words of letters, each with the mark of a word start."""
    text = text.lower()
    return ["▁" + text] if text.isalpha() else ["▁" + w for w in _NOT_LETTERS.split(text) if w]


def _stretches(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct stretches between white space, and each text as numbers of them."""
    parts = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
    coded = parts.flatten().dictionary_encode()
    bounds = parts.offsets.to_numpy().astype(np.int64)
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), bounds - bounds[0]


def word_counts(docs: DataFrame, text: str, language: str) -> DataFrame:
    """How often each language has each word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, BATCH_BYTES):
            names = np.array(batch.column(language).to_pylist())
            stretches, codes, bounds = _stretches(batch.column(text))
            rows = np.repeat(names, np.diff(bounds))
            for name in np.unique(names).tolist():
                held: dict[str, int] = {}
                times = np.bincount(codes[rows == name], minlength=len(stretches))
                for stretch in np.flatnonzero(times).tolist():
                    for word in _words(stretches[stretch]):
                        for part in range(0, len(word), BLOCK):
                            part = word[part : part + BLOCK]
                            held[part] = held.get(part, 0) + int(times[stretch])
                yield pa.RecordBatch.from_pydict({
                    "language": pa.array([name] * len(held), pa.string()),
                    "word": pa.array(list(held), pa.string()),
                    "times": pa.array(list(held.values()), pa.int64()),
                })

    counted = docs.select(text, language).mapInArrow(count, "language string, word string, times long")
    return counted.groupBy("language", "word").agg(F.sum("times").alias("times"))


def train(
    docs: DataFrame, lattice: Lattice, text: str = "text", language: str = "lang", key: str = "doc_id", sample: int = 1000
) -> tuple[list[str], np.ndarray]:
    """Learn piece probabilities for each language from about `sample` texts of each.

    Texts are chosen by a hash of their key, so the choice doesn't depend on
    how rows are stored. Rows without a text or a language are left out.
    Returns the languages and their piece probabilities; none of both if no
    row is left.
    """
    known = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    held = {r[0]: r[1] for r in known.groupBy(language).count().collect()}
    if not held:
        return [], np.zeros((lattice.size + 1, 0))
    share = F.create_map(*[x for k, n in held.items() for x in (F.lit(k), F.lit(sample / n))])
    chosen = known.where(sampled(key, share[F.col(language)]))
    rows = word_counts(chosen, text, language).toPandas()
    languages = sorted(held)
    words, at = np.unique(rows["word"].to_numpy(str), return_inverse=True)
    counts = np.zeros((len(words), len(languages)))
    np.add.at(counts, (at, np.searchsorted(languages, rows["language"].to_numpy(str))), rows["times"].to_numpy())
    return languages, fit(lattice, words.tolist(), counts)


def predict(
    docs: DataFrame,
    lattice: Lattice,
    model: tuple[list[str], np.ndarray],
    text: str = "text",
    label: str = "lang_pred",
    score: str = "score",
) -> DataFrame:
    """Add the likeliest language of each text and its probability among the learned ones.

    All are equally likely before the text is read. A null text, or one
    without a letter, is `und` with score 0; so is every text if nothing was learned.
    """
    languages, odds = model
    if not languages:
        return docs.withColumns({label: F.lit(UNKNOWN), score: F.lit(0.0)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, BATCH_BYTES):
            stretches, codes, bounds = _stretches(batch.column(text))
            own = [_words(s) for s in stretches]
            words = list({w: None for held in own for w in held})
            place = {w: i for i, w in enumerate(words)}
            logs = np.zeros((len(words) + 1, len(languages)))
            for part, group in _by_length(words) if words else ():
                logs[part] = word_logs(lattice, group, odds)
            # Most stretches are one word; the others sum theirs.
            first = np.array([place[h[0]] if h else len(words) for h in own], np.int64)
            each = logs[first]
            for i, held in enumerate(own):
                if len(held) > 1:
                    each[i] = logs[[place[w] for w in held]].sum(axis=0)
            letters = np.concatenate([[0], np.cumsum((first < len(words))[codes])])
            has = letters[bounds[1:]] > letters[bounds[:-1]]
            total = np.stack([np.bincount(np.repeat(np.arange(len(batch)), np.diff(bounds)), x[codes], len(batch)) for x in each.T], 1)
            best = total.argmax(axis=1)
            chance = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            yield with_columns(batch, {
                label: pa.array(np.where(has, np.array(languages, object)[best], UNKNOWN), pa.string()),
                score: pa.array(np.where(has, chance, 0.0)),
            })

    fields = [T.StructField(label, T.StringType()), T.StructField(score, T.DoubleType())]
    return docs.mapInArrow(add, with_fields(docs.schema, fields))


def held_out(key: str = "doc_id", parts: int = 4, part: int = 2) -> Column:
    """True for the rows that a model must not learn from; false for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The predicted language of each document; a quarter of them is held out from learning.

    `tokenizers` is the folder of vocabulary files, TOKENIZER_DIR if not given.
    """
    lattice = Lattice(read_pieces(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    docs = table(spark, tables_dir, "documents")
    model = train(docs.where(~held_out()), lattice)
    found = predict(docs.select("doc_id", "text"), lattice, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
