"""Score the quality of texts by labelling each line good or bad with a linear-chain random field."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormdesk.llm.frames import binary, sampled, slices, table, unused, with_columns, with_fields
from stormdesk.llm.language import held_out
from stormdesk.llm.words import SPACED, scan

# Kinds of bytes whose share in a line is a feature.
_KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b".,;:'\"-", b"!?", b"()[]{}<>/\\|_=", b"#$%&*+@^`~")
_KIND_OF = np.full(256, len(_KINDS) + 1, np.uint8)  # control characters
_KIND_OF[128:] = len(_KINDS)
for _number, _members in enumerate(_KINDS):
    _KIND_OF[list(_members)] = _number
_SHARES = len(_KINDS) + 2
# Shares, their square roots, what the line's length and words say, and how often a word comes again
# at once or after one other; then the same of both neighbours.
_OWN = 2 * _SHARES + 5
FEATURES = 3 * _OWN + 3


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each line, its length in bytes, and where each text's lines start and end.

    A text has one line more than line feeds, so an empty or null text has
    one empty line. Next to a line's own features stand those of the lines
    before and after it, or zeros with a mark at the ends of a text.
    """
    raw, edges = binary(texts)
    feeds = np.flatnonzero(raw == 0x0A)
    per_text = np.searchsorted(feeds, edges[1:]) - np.searchsorted(feeds, edges[:-1]) + 1
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    starts = np.empty(bounds[-1], np.int64)
    first = np.zeros(len(starts), bool)
    first[bounds[:-1]] = True
    starts[first], starts[~first] = edges[:-1], feeds + 1
    ends = np.empty_like(starts)
    last = np.zeros(len(starts), bool)
    last[bounds[1:] - 1] = True
    ends[last], ends[~last] = edges[1:], feeds
    sizes = ends - starts
    line = np.repeat(np.arange(len(starts)), sizes + ~last)
    counts = np.bincount(line * _SHARES + _KIND_OF[raw], minlength=len(starts) * _SHARES).reshape(-1, _SHARES).astype(float)
    counts[~last, _SHARES - 1] -= 1  # the line feed itself
    shares = counts / np.maximum(sizes, 1)[:, None]
    words = counts[:, 3] + 1
    found = scan(texts, SPACED)
    at = np.searchsorted(starts, found.starts, "right") - 1
    repeats = []
    for back in (1, 2):
        same = (found.hashes[back:] == found.hashes[:-back]) & (at[back:] == at[:-back])
        repeats.append(np.bincount(at[back:][same], minlength=len(starts)) / words)
    own = np.column_stack([shares, np.sqrt(shares), np.log1p(sizes) / 8, np.log1p(sizes / words) / 4, sizes == 0, *repeats])
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first], after[last] = 0, 0
    return np.column_stack([own, before, after, first, last, np.ones(len(own))]), sizes, bounds


def marginals(scores: np.ndarray, links: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chance that each line is good, and of each pair of labels between a line and the next.

    `scores` has a log weight for (bad, good) by line, `links` one for each
    pair of neighbouring labels. All texts are passed at once, line by line
    forwards and then backwards.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = bounds[:-1][order], sizes[order]
    forward, backward = scores.copy(), np.zeros_like(scores)
    active = [int(np.count_nonzero(sizes > step)) for step in range(int(sizes.max(initial=0)))]
    for step in range(1, len(active)):
        at = starts[: active[step]] + step
        forward[at] += np.logaddexp(forward[at - 1, :1] + links[0], forward[at - 1, 1:] + links[1])
    for step in range(len(active) - 1, 0, -1):
        at = starts[: active[step]] + step
        after = scores[at] + backward[at]
        backward[at - 1] = np.logaddexp(links[:, 0] + after[:, :1], links[:, 1] + after[:, 1:])
    both = forward + backward
    good = 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -700, 700)))
    inner = np.ones(len(scores), bool)
    inner[bounds[1:] - 1] = False
    at = np.flatnonzero(inner)
    total = np.logaddexp(both[at, 0], both[at, 1])
    pairs = forward[at, :, None] + links + (scores[at + 1] + backward[at + 1])[:, None, :]
    return good, np.exp(pairs - total[:, None, None])


def fit(features: np.ndarray, bounds: np.ndarray, labels: np.ndarray, steps: int = 150, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Learn line and link weights that make the labels likely; each line has its text's label.

    Texts count alike whatever their number of lines.
    """
    sizes = np.diff(bounds)
    share = 1 / (len(labels) * sizes)
    weight, truth = np.repeat(share, sizes), np.repeat(labels, sizes)
    inner = np.ones(len(truth), bool)
    inner[bounds[1:] - 1] = False
    told = np.zeros((2, 2))
    np.add.at(told, (truth[inner], truth[inner]), weight[inner])
    state = np.zeros(features.shape[1] + 4)
    speed, size = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        weights, links = state[:-4], state[-4:].reshape(2, 2)
        scores = np.zeros((len(features), 2))
        scores[:, 1] = features @ weights
        good, pairs = marginals(scores, links, bounds)
        slope = np.concatenate([features.T @ (weight * (truth - good)), (told - (weight[inner, None, None] * pairs).sum(axis=0)).ravel()])
        slope -= decay * state
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        state = state + 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-9)
    return state[:-4], state[-4:].reshape(2, 2)


def train(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality", sample: int = 4000) -> tuple[np.ndarray, np.ndarray]:
    """Learn from about `sample` labelled texts, chosen by a hash of their key.

    Keys labelled more than once take the mean label. The field learns from
    all lines of the chosen texts. Without texts of both labels there is
    nothing to tell apart, and every text will score one half.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).groupBy(key).agg(F.round(F.avg(label)).cast("int").alias("label"))
    held = max(known.count(), 1)
    chosen = known.where(sampled(key, sample / held))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            features, _, bounds = line_features(batch.column(text))
            kept = [features[a:b] for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_pydict({
                "features": pa.array([x.astype(np.float32).tobytes() for x in kept], pa.binary()),
                "label": batch.column("label"),
            })

    texts = docs.select(key, text).join(F.broadcast(chosen), key).select(text, "label")
    rows = texts.mapInArrow(read, "features binary, label int").collect()
    if len({r.label for r in rows}) < 2:
        return np.zeros(FEATURES), np.zeros((2, 2))
    rows.sort(key=lambda r: (r.label, bytes(r.features)))
    each = [np.frombuffer(r.features, np.float32).reshape(-1, FEATURES) for r in rows]
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in each])])
    return fit(np.concatenate(each).astype(float), bounds, np.array([r.label for r in rows]))


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], text: str = "text", score: str = "score") -> DataFrame:
    """Add the quality of each text: its lines' chances to be good, weighted by their length.

    An empty or null text has one empty line, which is scored like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, links = shared.value
        for batch in slices(batches, text):
            features, sizes, bounds = line_features(batch.column(text))
            scores = np.zeros((len(features), 2))
            scores[:, 1] = features @ weights
            good, _ = marginals(scores, links, bounds)
            weight = sizes + 1.0
            total = np.add.reduceat(good * weight, bounds[:-1]) / np.add.reduceat(weight, bounds[:-1])
            yield with_columns(batch, {score: pa.array(np.clip(total, 0, 1))})

    return docs.mapInArrow(add, with_fields(docs.schema, [T.StructField(score, T.DoubleType())]))


def _learned(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return train(docs, labels.where(~held_out(parts=3, part=1)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of each document as its labels mark it; a third of the rows is held out from learning."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score(docs, _learned(docs, table(spark, tables_dir, "labels")))
    return scored.select(
        "doc_id",
        held_out(parts=3, part=1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Keep the documents whose quality is `least` or more, with their own columns."""
    quality = unused(docs, "quality")
    scored = score(docs, _learned(docs, labels), score=quality)
    return scored.where(F.col(quality) >= least).select(*docs.columns)
