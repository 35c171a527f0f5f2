"""Nearest vectors by inner product, found with one bit per dimension.

1. All vectors are dealt into blocks of a few megabytes. A block takes the mean off its
   vectors, turns what is left by a random rotation and keeps only the signs, packed, with
   two numbers per vector: one that makes the estimate of an inner product unbiased and one
   that bounds its error.
2. Queries meet every block. The ``k``-th largest true inner product among the vectors with
   the best estimates is a floor; of the others, only those whose estimate plus error bound
   reaches the floor are compared in full.
3. The best of all blocks are put together for each query.

Every vector is searched, so the work is queries times rows; the bits make each step cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.llm.files import few_rows_per_batch

BLOCK_BYTES = 8 * 1024 * 1024
QUERY_BYTES = 1024 * 1024
# An estimate is too low by more than this many standard errors in 3 of 100 cases, and only
# vectors at the very edge of the result are lost by that.
ERROR_BOUND = 1.9
# So many times ``k`` vectors with the best estimates set the floor.
LIKELY = 10
QUERIES_AT_ONCE = 256


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def encode_signs(vectors: np.ndarray) -> tuple[np.ndarray, ...]:
    """Mean, packed signs, scale and error unit of each vector.

    The inner product of a query q with a vector is near <q, mean> + scale * <Rq, signs>,
    with an error of about error * |q|.
    """
    mean = vectors.mean(axis=0)
    size = vectors.shape[1]
    turned = (vectors - mean) @ rotation(size).T
    norm = np.linalg.norm(turned, axis=1)
    # Cosine of the angle between the vector and its signs; vectors at the mean have none.
    along = np.abs(turned).sum(axis=1) / np.sqrt(size) / np.where(norm, norm, 1)
    along[norm == 0] = 1
    error = norm * np.sqrt(np.maximum(0, 1 - along**2)) / along / np.sqrt(max(1, size - 1))
    return mean, np.packbits(turned > 0, axis=1), norm / along / np.sqrt(size), error


class Block:
    """A block of vectors with their codes."""

    def __init__(self, row) -> None:
        self.ids = np.frombuffer(row.ids, np.int64)
        self.vectors = np.frombuffer(row.vectors, np.float64).reshape(len(self.ids), row.size)
        self.mean = np.frombuffer(row.mean, np.float64)
        codes = np.frombuffer(row.codes, np.uint8).reshape(len(self.ids), -1)
        self.signs = np.unpackbits(codes, axis=1, count=row.size).astype(np.float32) * 2 - 1
        self.scale, self.error = np.frombuffer(row.scales, np.float64).reshape(2, -1)

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[list[int], list[float]]]:
        """Ids and inner products of the ``k`` best of this block for each query."""
        turned = (queries @ rotation(queries.shape[1]).T).astype(np.float32)
        estimates = (turned @ self.signs.T) * self.scale + (queries @ self.mean)[:, None]
        norms = np.linalg.norm(queries, axis=1)
        for query_id, query, estimate, norm in zip(ids, queries, estimates, norms):
            estimate[self.ids == query_id] = -np.inf
            likely = np.arange(len(estimate))
            if len(likely) > LIKELY * k:
                likely = np.argpartition(-estimate, LIKELY * k)[: LIKELY * k]
            likely = likely[estimate[likely] > -np.inf]
            scores = self.scores(likely, query)
            if len(likely) == LIKELY * k:
                floor = np.partition(scores, -k)[-k]
                estimate[likely] = -np.inf
                others = np.flatnonzero(estimate >= floor - ERROR_BOUND * norm * self.error)
                likely = np.concatenate((likely, others))
                scores = np.concatenate((scores, self.scores(others, query)))
            best = np.lexsort((self.ids[likely], -scores))[:k]
            yield self.ids[likely[best]].tolist(), scores[best].tolist()

    def scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """True inner products, added up in one order so that copies are equal to the last bit."""
        return (self.vectors[rows] * query).sum(axis=1)


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id``, ``vector`` and its ``size``, without rows that cannot be compared."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        .where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
        .withColumn("size", F.size("vector"))
    )


def _dealt(vectors: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Vectors with the number of the block they go to, and how many blocks there are."""
    values = vectors.agg(F.sum("size")).first()[0] or 0
    blocks = values * 8 // block_bytes + 1
    return vectors.withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int")), blocks


def _stacked(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return rows["id"].to_numpy(np.int64), np.stack(rows["vector"].to_numpy()).astype(np.float64)


def _index_block(rows: pd.DataFrame) -> pd.DataFrame:
    ids, vectors = _stacked(rows)
    mean, codes, scale, error = encode_signs(vectors)
    parts = {"ids": ids, "vectors": vectors, "mean": mean, "codes": codes, "scales": np.stack((scale, error))}
    return pd.DataFrame({"size": rows["size"].iloc[:1], "block": rows["block"].iloc[:1]}
                        | {name: [part.tobytes()] for name, part in parts.items()})


def _query_block(rows: pd.DataFrame) -> pd.DataFrame:
    ids, vectors = _stacked(rows)
    return pd.DataFrame({"size": rows["size"].iloc[:1], "query_ids": [ids.tobytes()], "queries": [vectors.tobytes()]})


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    work_dir: str,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's ``k`` nearest.

    ``score`` is the inner product in double precision; the largest come first, ties go to
    the smaller id. A query never finds rows with its own id. Null ids and vectors that are
    null, empty, zero or hold a null or non-finite value take no part, and vectors are only
    compared with others of their length. With fewer than ``k`` candidates all come back.
    Blocks are written below ``work_dir``, a folder all executors share.
    """
    spark = vectors.sparkSession
    dealt, blocks = _dealt(usable_vectors(vectors, id_col, vector_col), block_bytes)
    asked, _ = _dealt(usable_vectors(queries, id_col, vector_col), QUERY_BYTES)
    keys = ["size", "block"]
    index = dealt.groupBy(*keys).applyInPandas(
        _index_block, "size int, block int, ids binary, vectors binary, mean binary, codes binary, scales binary")
    requests = (
        asked.groupBy(*keys).applyInPandas(_query_block, "size int, query_ids binary, queries binary")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                block = Block(row)
                ids = np.frombuffer(row.query_ids, np.int64)
                wanted = np.frombuffer(row.queries, np.float64).reshape(len(ids), row.size)
                for at in range(0, len(ids), QUERIES_AT_ONCE):
                    part = slice(at, at + QUERIES_AT_ONCE)
                    found = pd.DataFrame(block.search(ids[part], wanted[part], k), columns=["ids", "scores"])
                    yield found.assign(query_id=ids[part])

    with few_rows_per_batch(spark):
        # A fixed number of partitions, since little data here means much work.
        pairs = index.repartition(blocks, *keys).join(requests.repartition(blocks, *keys), keys)
        pairs.mapInPandas(search, "ids array<long>, scores array<double>, query_id long").write.parquet(
            f"{work_dir}/found")
    best = F.transform(F.arrays_zip("ids", "scores"), lambda x: F.struct((-x.scores).alias("s"), x.ids.alias("id")))
    return (
        spark.read.parquet(f"{work_dir}/found").groupBy("query_id")
        .agg(F.slice(F.array_sort(F.flatten(F.collect_list(best))), 1, k).alias("best"))
        .select("query_id", F.posexplode("best").alias("place", "found"))
        .select("query_id", (F.col("place") + 1).alias("rank"), F.col("found.id").alias("vec_id"),
                (-F.col("found.s")).alias("score"))
    )
