"""Exact search for the vectors of highest inner product, from sorted lists of their components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormdesk.llm.frames import table

# Vectors and queries that one task compares at a time.
BLOCK_ROWS = 8192
QUERY_ROWS = 1024
# Shares of the sorted lists read before each look at the bounds.
DEPTHS = (0.05, 0.2, 0.5)
_BLOCK = "ids binary, components binary, width int"


def _blocks(vectors: DataFrame, key: str, vector: str, rows: int) -> DataFrame:
    """Rows packed into blocks of equally long vectors."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[int, tuple[list[np.ndarray], list[np.ndarray]]] = {}

        def packed(width: int) -> pa.RecordBatch:
            ids, components = (np.concatenate(x) for x in kept.pop(width))
            return pa.RecordBatch.from_pydict({
                "ids": pa.array([ids.tobytes()], pa.binary()),
                "components": pa.array([components.tobytes()], pa.binary()),
                "width": pa.array([width], pa.int32()),
            })

        for batch in batches:
            sizes = pc.list_value_length(batch.column(vector)).to_numpy()
            for width in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == width))
                ids = part.column(key).to_numpy()
                values = part.column(vector).flatten().to_numpy().reshape(len(ids), width)
                for first in range(0, len(ids), rows):
                    held = kept.setdefault(width, ([], []))
                    held[0].append(ids[first : first + rows])
                    held[1].append(values[first : first + rows])
                    if sum(map(len, held[0])) >= rows:
                        yield packed(width)
        for width in list(kept):
            yield packed(width)

    return vectors.where(F.size(vector) > 0).select(key, vector).mapInArrow(pack, _BLOCK)


def _best(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The k best vectors of a block for each query, as (query, places, scores).

    Each component has a list of the vectors sorted by it, read from the end
    that adds most to the query's score. What a vector has not shown yet lies
    between the last value read and the end of the list, which bounds its
    score. When k lower bounds are above a vector's upper bound, it is out.
    What is left is read to the end.
    """
    # Whole numbers below 2**53 stay exact in floating point, which multiplies fast.
    limit = np.abs(queries).max(initial=0).astype(float) * np.abs(vectors).max(initial=0) * vectors.shape[1]
    exact = np.float64 if limit < 2**53 else object
    queries, vectors = queries.astype(exact), vectors.astype(exact)
    lists = np.sort(vectors, axis=0)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    count = len(vectors)
    alive = np.ones((len(queries), count), bool)
    alive[own[:, None] == ids] = False
    for depth in DEPTHS if count > 4 * k else ():
        read = int(depth * count)
        high, low = lists[count - 1 - read], lists[read]
        # Seen components count as they are, the others as far as they may reach.
        most = up @ np.where(vectors >= high, vectors, high).T + down @ np.where(vectors <= low, vectors, low).T
        least = up @ np.where(vectors >= high, vectors, lists[0]).T + down @ np.where(vectors <= low, vectors, lists[-1]).T
        floor = np.where(alive, least, -np.inf)
        bar = np.partition(floor, count - k, axis=1)[:, count - k]
        alive &= most >= bar[:, None]
        if alive.sum(axis=1).max(initial=0) <= 4 * k:
            break
    for query in range(len(queries)):
        places = np.flatnonzero(alive[query])
        scores = vectors[places] @ queries[query]
        order = np.lexsort((ids[places], -scores))[:k]
        yield query, places[order], scores[order]


def top_k(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "vector", k: int = 20) -> DataFrame:
    """The `k` vectors of highest inner product for each query, itself left out; ties go to smaller keys.

    Components are whole numbers (bigint) and keys are longs. Vectors of
    another length than the query's take no part in its search; nor do null
    keys and empty vectors. Returns query_id, rank, `key` and score. Queries and vectors meet
    block by block, and each pair of blocks passes on k rows a query at most.
    """
    asked = _blocks(queries.where(F.col(key).isNotNull()), key, vector, QUERY_ROWS)
    held = _blocks(vectors.where(F.col(key).isNotNull()), key, vector, BLOCK_ROWS)
    asked = asked.select("width", F.col("ids").alias("query_ids"), F.col("components").alias("query_components"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own, ids = (np.frombuffer(row[n], np.int64) for n in ("query_ids", "ids"))
                wanted, known = (
                    np.frombuffer(row[n], np.int64).reshape(-1, row["width"]) for n in ("query_components", "components")
                )
                found = list(_best(wanted, own, known, ids, k))
                yield pa.RecordBatch.from_pydict({
                    "query_id": pa.array(np.concatenate([np.full(len(p), own[q]) for q, p, _ in found])),
                    "key": pa.array(np.concatenate([ids[p] for _, p, _ in found])),
                    "score": pa.array(np.concatenate([s for _, _, s in found]).astype(np.int64)),
                })

    pairs = held.join(asked, "width").repartition(_tasks(vectors))
    near = pairs.mapInArrow(search, "query_id long, key long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("key").alias(key), "score")


def _tasks(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def scaled(vector: Column, factor: int = 64) -> Column:
    """Each component times `factor`, rounded down to a whole number."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    embeddings = table(spark, tables_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = embeddings.where(F.col("embedding").isNotNull() & finite).select("vec_id", scaled(F.col("embedding")).alias("vector"))
    return top_k(whole, whole.where(F.col("vec_id") % 20 == 0))
