"""Approximate nearest neighbours with a permutation index.

Each vector is represented by its nearest pivots in order.  Inverted files, one per pivot,
post which vectors have it and at what place.  A query adds up, pivot by pivot, how
far its own order is from each posted one (Spearman's footrule); the vectors that come
closest are ranked again by their exact inner product.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows whose inverted files one task holds, and queries that it answers with them.
SHARD_ROWS, BLOCK_QUERIES = 10_000, 4_000

_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def usable_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(vec_id, vector): vectors that can be compared.

    Left out are null and all-zero vectors, those with a null or non-finite component, those
    of another length than most, and rows without an id.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.where(F.col("vec_id").isNotNull() & fine)
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (size["size"] if size else 0))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _orders(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :length]


def _searcher(pivots: np.ndarray, length: int, share: float, least: int, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(rows) or not len(queries):
            return _FOUND.empty_table()
        rows = rows.sort_by("vec_id")
        ids, vectors = rows["vec_id"].to_numpy(), _matrix(rows["vector"])
        # Inverted files: for each pivot, the rows that have it and its place with them.
        order = _orders(vectors, pivots, length).ravel()
        by_pivot = np.argsort(order, kind="stable")
        bounds = np.searchsorted(order[by_pivot], np.arange(len(pivots) + 1))
        posted, places = by_pivot // length, by_pivot % length
        kept = min(len(ids), max(least, int(share * len(ids))))
        wanted = _matrix(queries["vector"])
        found = []
        for query, vector, own in zip(queries["vec_id"].to_pylist(), wanted, _orders(wanted, pivots, length)):
            near = np.zeros(len(ids), np.int64)  # how much shorter the footrule is than with no pivot in common
            for place, pivot in enumerate(own):
                post = slice(bounds[pivot], bounds[pivot + 1])
                near[posted[post]] += 2 * (length - np.maximum(places[post], place))
            near = near * -len(ids) + np.arange(len(ids))  # ties go to the smaller id
            some = np.argpartition(near, kept - 1)[:kept]
            some = some[ids[some] != query]
            scores = (vectors[some] * vector).sum(axis=1)
            best = np.lexsort((ids[some], -scores))[:k]
            found.append((np.full(len(best), query), ids[some][best], scores[best]))
        return pa.table([np.concatenate(part) for part in zip(*found)], schema=_FOUND)

    return search


def nearest(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 20,
    pivots: int = 512,
    length: int = 96,
    share: float = 0.2,
    least: int = 1000,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the `k` rows with the largest inner product with each query.

    Both inputs come from `usable_vectors`.  At most `pivots` vectors serve as pivots; every
    row is indexed.  The `share` of rows whose order of pivots is closest (but `least` of a
    shard) is ranked exactly.  A row with the query's own id is no candidate; equal scores
    go to the smaller id.  Fewer rows than `k` are all returned.
    """
    sample = rows.select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(pivots).collect()
    shards = -(-rows.count() // SHARD_ROWS) or 1
    blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    schema = "query_id long, vec_id long, score double"
    if not sample:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    matrix = np.array([row["vector"] for row in sample])
    placed = lambda df, own, n, other, m: df.select(
        "vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other)
    )
    search = _searcher(matrix, min(length, len(matrix)), share, least, k)
    left = placed(rows, "shard", shards, "block", blocks).groupBy("shard", "block")
    right = placed(queries, "block", blocks, "shard", shards).groupBy("shard", "block")
    found = left.cogroup(right).applyInArrow(search, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbour_report(spark, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    rows = usable_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    return nearest(rows, rows.where(F.col("vec_id") % 20 == 0))
