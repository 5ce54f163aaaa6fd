"""Whiten vectors: turn them so that their strongest directions come first, each with variance one.

Dividing by a direction's spread needs small singular values to be as exact
as large ones, so the covariance matrix is never formed. The centred rows are
reduced to a triangular matrix block by block, wherever they are; only that
matrix, as wide as a vector, reaches the driver. Its singular values come from
quotient-difference transforms, which keep their relative accuracy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormdesk.llm.frames import saved, table, with_columns, with_fields

# Triangular matrices that one task joins into one.
JOINED = 32
_EPS = np.finfo(float).eps


@dataclass
class Whitening:
    """What is needed to whiten a vector: directions stand in columns, the strongest first."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Centred vectors projected on the directions, each over its spread; NaN where there is no spread."""
        with np.errstate(divide="ignore", invalid="ignore"):
            scale = np.where(self.variances > 0, 1 / np.sqrt(self.variances), np.nan)
        return (vectors - self.sums / self.count) @ self.directions * scale


# --- singular values and directions of a small matrix -------------------------------


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Reflect a square matrix from both sides until only its diagonal and the one above are left.

    Returns the two diagonals and the product of the reflections from the right.
    """
    held, size = matrix.astype(float), len(matrix)
    right = np.eye(size)

    def mirror(x: np.ndarray) -> np.ndarray:
        """The unit normal of the reflection that turns x into a multiple of the first axis."""
        normal = x.copy()
        normal[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(normal)
        return normal / length if length else normal

    for k in range(size):
        v = mirror(held[k:, k])
        held[k:, k:] -= 2 * np.outer(v, v @ held[k:, k:])
        if k + 1 < size:
            v = mirror(held[k, k + 1 :])
            held[k:, k + 1 :] -= 2 * np.outer(held[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(held).copy(), np.diag(held, 1).copy(), right


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """The squared singular values of a bidiagonal matrix, largest first, by differential qd transforms with shifts.

    Each transform moves the matrix closer to a diagonal one and takes a
    shift off all squared values. The shift is a lower bound of the smallest,
    found from the transform without a shift, so no value turns negative. The
    matrix falls apart where an entry above the diagonal has become negligible.
    """
    squares = diagonal**2
    # An exact zero would divide by zero; this one is lost in rounding.
    floor = max(squares.max(initial=0), (above**2).max(initial=0)) * 1e-60
    if floor == 0:
        return np.zeros(len(diagonal))
    parts = [(np.maximum(squares, floor).tolist(), (above**2).tolist(), 0.0)]
    values = []
    while parts:
        q, e, taken = parts.pop()
        if len(q) == 1:
            values.append(q[0] + taken)
            continue
        cut = next((i for i in range(len(e)) if e[i] <= (8 * _EPS) ** 2 * (taken + min(q[i], q[i + 1]))), None)
        if cut is not None:
            parts += [(q[: cut + 1], e[:cut], taken), (q[cut + 1 :], e[cut + 1 :], taken)]
            continue
        if q[0] < q[-1]:
            q, e = q[::-1], e[::-1]  # small values settle at the end
        d = q[0]
        inverse = 1 / d
        for i in range(len(e)):
            d = q[i + 1] * (d / (d + e[i]))
            inverse += 1 / d
        shift = (1 - 4 * len(q) * _EPS) / inverse
        new = _shifted(q, e, shift)
        if new is None:
            shift, new = 0.0, _shifted(q, e, 0.0)
        parts.append((*new, taken + shift))
    return np.sort(values)[::-1]


def _shifted(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One transform; None if the shift was too large."""
    heads, tails, d = [], [], q[0] - shift
    for i in range(len(e)):
        if d <= 0:
            return None
        heads.append(d + e[i])
        ratio = q[i + 1] / heads[-1]
        tails.append(e[i] * ratio)
        d = d * ratio - shift
    return None if d <= 0 else ([*heads, d], tails)


def singular_directions(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors of a bidiagonal matrix B for squared singular values, in columns.

    B'B less a value is factored from the top and from the bottom. The two
    meet ("twist") at the row where the least is left over, and the vector
    follows from there with few roundings. Where values nearly agree, further
    twists give the other vectors of the group, made orthogonal to the first.
    """
    main, side = diagonal**2 + np.concatenate([[0], above**2]), diagonal[:-1] * above
    size, found = len(main), []
    tiny = _EPS * _EPS * (main.max(initial=0) + np.abs(side).max(initial=0)) + np.finfo(float).tiny
    for value in values:
        near = [v for v, other in zip(found, values) if abs(other - value) <= 1e-3 * abs(value) + tiny]
        top, bottom = main - value, main - value
        for i in range(size):
            if i:
                top[i] -= side[i - 1] ** 2 / top[i - 1]
            top[i] = top[i] if abs(top[i]) > tiny else tiny
        for i in reversed(range(size)):
            if i + 1 < size:
                bottom[i] -= side[i] ** 2 / bottom[i + 1]
            bottom[i] = bottom[i] if abs(bottom[i]) > tiny else tiny
        best = np.zeros(size)
        for twist in np.argsort(np.abs(top + bottom - (main - value)), kind="stable"):
            z = np.zeros(size)
            z[twist] = 1
            for i in reversed(range(twist)):
                z[i] = -side[i] * z[i + 1] / top[i]
            for i in range(twist, size - 1):
                z[i + 1] = -side[i] * z[i] / bottom[i + 1]
            z /= np.linalg.norm(z)
            own = z
            for _ in range(2):
                own = own - sum((v * (v @ own) for v in near), np.zeros(size))
            if np.linalg.norm(own) > np.linalg.norm(best):
                best = own
            if np.linalg.norm(best) > 0.1:
                break
        found.append(best / np.linalg.norm(best))
    return np.array(found).reshape(-1, size).T


# --- on Spark --------------------------------------------------------------------


def _rows(batch: pa.RecordBatch, vector: str) -> np.ndarray:
    return batch.column(vector).flatten().to_numpy().reshape(len(batch), -1)


def _summed(partial: DataFrame) -> np.ndarray:
    """The sum of arrays of equal length, place by place."""
    each = partial.select(F.posexplode("part")).groupBy("pos").agg(F.sum("col")).orderBy("pos")
    return np.array([total for _, total in each.collect()])


def _triangle(vectors: DataFrame, vector: str, centre: np.ndarray) -> np.ndarray:
    """The triangular factor of all centred vectors, joined from those of their blocks."""

    def reduce(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        held = None
        for block in blocks:
            held = np.linalg.qr(block if held is None else np.vstack([held, block]), mode="r")
        if held is not None:
            yield pa.RecordBatch.from_pydict({"factor": pa.array([held.tobytes()], pa.binary())})

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduce(_rows(batch, vector) - centre for batch in batches if len(batch))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduce(np.frombuffer(x.as_py()).reshape(-1, len(centre)) for batch in batches for x in batch.column("factor"))

    factors = saved(vectors.select(vector).mapInArrow(first, "factor binary"))
    count = factors.count()
    while count > 1:
        count = -(-count // JOINED)
        factors = saved(factors.repartition(count).mapInArrow(join, "factor binary"))
    factor = np.frombuffer(factors.first().factor).reshape(-1, len(centre))
    return np.vstack([factor, np.zeros((len(centre) - len(factor), len(centre)))])


def fit(vectors: DataFrame, vector: str, components: int) -> Whitening:
    """Learn the strongest directions of vectors of whole numbers (arrays of long, all equally long, one at least)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                part = np.concatenate([[len(batch)], _rows(batch, vector).sum(axis=0)])
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.list_(pa.int64()))})

    count, *sums = _summed(vectors.select(vector).mapInArrow(add, "part array<long>")).tolist()
    sums = np.array(sums)
    triangle = _triangle(vectors, vector, sums / count)
    diagonal, above, right = bidiagonal(triangle)
    values = squared_singular_values(diagonal, above)
    # What is below rounding of the largest value is no spread at all.
    wanted = np.where(values > (len(values) * _EPS) ** 2 * values[0], values, 0)[:components]
    directions = right @ singular_directions(diagonal, above, wanted)
    return Whitening(count, sums, directions, wanted / count, float((triangle**2).sum() / count))


def identity_error(vectors: DataFrame, vector: str, whitening: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    size = len(whitening.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                white = whitening.apply(_rows(batch, vector))
                yield pa.RecordBatch.from_pydict({"part": pa.array([(white.T @ white).ravel()], pa.list_(pa.float64()))})

    covariance = _summed(vectors.select(vector).mapInArrow(products, "part array<double>")).reshape(size, size) / whitening.count
    spread = whitening.variances > 0
    return float(np.abs(covariance - np.eye(size))[np.ix_(spread, spread)].max(initial=0))


def whiten(rows: DataFrame, whitening: Whitening, vector: str) -> DataFrame:
    """Add `whitened`, the vector in the learned directions, and `deviation`.

    The deviation is the squared distance from the mean, times the squared
    number of vectors learned from, which makes it a whole number; null if
    that exceeds a long. Columns of these names are replaced.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                held = _rows(batch, vector)
                apart = whitening.count * held - whitening.sums
                large = (apart.astype(float) ** 2).sum(axis=1) >= 2.0**63 * (1 - 1e-9)
                white = whitening.apply(held)
                edges = np.arange(len(held) + 1) * white.shape[1]
                yield with_columns(batch, {
                    "whitened": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(white.ravel(), from_pandas=True)),
                    "deviation": pa.array((apart**2).sum(axis=1), mask=large),
                })

    fields = [T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.LongType())]
    return rows.mapInArrow(add, with_fields(rows.schema, fields))


def whole_vectors(rows: DataFrame, vector: str, factor: int = 256) -> DataFrame:
    """Rows whose vector has only finite components, each times `factor` and rounded down.

    Vectors that are null, empty, or of another length than most take no part.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)
    whole = whole.withColumn(vector, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))
    length = whole.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return whole.where(F.size(vector) == (length.length if length else 0))


def whitened_embeddings(spark: SparkSession, tables_dir: str, components: int = 4) -> DataFrame:
    """Every embedding in the four strongest directions of all distinct embeddings.

    No row comes back where no embedding is usable. Where embeddings spread
    over fewer directions, the others are null.
    """
    rows = whole_vectors(table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    distinct = saved(rows.select("embedding").distinct())
    if distinct.isEmpty():
        return spark.createDataFrame([], _RESULT)
    learned = fit(distinct, "embedding", components)
    error = identity_error(distinct, "embedding", learned)
    explained = F.array(*[F.lit(float(v / learned.total) if learned.total else 0.0) for v in learned.variances])
    found = whiten(rows, learned, "embedding").select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return found.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(learned.count).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"),
    )


_RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
