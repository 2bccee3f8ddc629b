"""Nearest neighbours by inner product from randomly rotated one-bit codes.

Each vector is rotated at random and keeps one bit per dimension, its length and how well the
bits align with it.  These give an estimate of any inner product and a bound on the error.  In
each block of vectors, those whose upper bound reaches the k-th best lower bound are reranked
exactly; the best of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.common import stored

#: Vectors in a block, on average, and queries that meet it at a time.
BLOCK = 8192
QUERIES = 512
#: Width of the error bound in standard deviations of the estimate.
WIDTH = 3.0


def rotation(dimensions: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix, the same for equal arguments."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


class Codes:
    """One-bit codes of a block of vectors."""

    def __init__(self, vectors: np.ndarray, turn: np.ndarray):
        self.dimensions = vectors.shape[1]
        turned = vectors @ turn
        self.bits = np.packbits(turned > 0, axis=1)
        self.length = np.linalg.norm(vectors, axis=1)
        # Inner product of the unit vector with the unit vector that its bits stand for.
        self.aligned = np.maximum(np.abs(turned).sum(axis=1) / np.sqrt(self.dimensions) / self.length, 1e-9)

    def bounds(self, query: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds on the inner product of `query` with each vector."""
        turned = np.zeros(self.bits.shape[1] * 8)
        turned[: self.dimensions] = query @ turn
        # The sum over set bits comes from a table of 256 sums for each byte of the code.
        table = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) @ turned.reshape(-1, 8).T
        chosen = table[self.bits, np.arange(self.bits.shape[1])].sum(axis=1)
        estimate = (2 * chosen - turned.sum()) / np.sqrt(self.dimensions) / self.aligned
        missed = np.sqrt(np.maximum(0, 1 - self.aligned**2)) / self.aligned
        error = WIDTH * np.linalg.norm(query) * missed / np.sqrt(max(1, self.dimensions - 1))
        return self.length * (estimate - error), self.length * (estimate + error)


def _matrix(column: pa.Array | pa.Scalar) -> np.ndarray:
    return np.frombuffer(column.as_py(), np.float64)


def _blocks(vectors: DataFrame, size: int, name: str) -> DataFrame:
    """Pack vectors of equal length into blocks of about `size`: ids and values as bytes."""
    counts = {r["dimensions"]: -(-r["count"] // size) for r in vectors.groupBy("dimensions").count().collect()}
    parts = F.lit(1)
    for dimensions, n in counts.items():
        parts = F.when(F.col("dimensions") == dimensions, n).otherwise(parts)
    keyed = vectors.withColumn("part", F.pmod(F.xxhash64("vec_id", F.lit(name)), parts))

    def pack(rows: pa.Table) -> pa.Table:
        ids = rows["vec_id"].to_numpy().astype(np.int64)
        values = rows["embedding"].combine_chunks().flatten().to_numpy()
        return pa.table({
            "dimensions": rows["dimensions"][:1], "part": rows["part"][:1],
            f"{name}_ids": pa.array([ids.tobytes()], pa.binary()), f"{name}_values": pa.array([values.astype(np.float64).tobytes()], pa.binary())})

    schema = f"dimensions int, part long, {name}_ids binary, {name}_values binary"
    return keyed.groupBy("dimensions", "part").applyInArrow(pack, schema)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is non-zero and free of nulls, NaN and infinities; dimensions added."""
    values = F.transform("embedding", lambda x: x.cast("double"))
    plain = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("embedding")).where("vec_id is not null")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return plain.where(finite & F.exists("embedding", lambda x: x != 0)).withColumn("dimensions", F.size("embedding"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k vectors with the largest inner product for each query.

    Both inputs have vec_id and embedding.  A query never finds rows of its own id; vectors of
    another length than the query's, and unusable ones, take no part.  Returns query_id, rank
    (from 1), vec_id and score, ties to the smaller vec_id.  Repeated rows are found each;
    a repeated query is answered once.
    """
    base = stored(_blocks(usable(vectors), BLOCK, "base"), "vector-blocks")
    asked = _blocks(usable(queries).dropDuplicates(["vec_id"]), QUERIES, "query").withColumnRenamed("part", "query_part")
    met = base.join(asked, "dimensions").repartition("dimensions", "part", "query_part")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimensions, ids, values, query_ids, query_values in zip(*batch.columns):
                d = dimensions.as_py()
                ids, query_ids = (np.frombuffer(x.as_py(), np.int64) for x in (ids, query_ids))
                block, asked_for = (np.frombuffer(x.as_py(), np.float64).reshape(-1, d) for x in (values, query_values))
                turn = rotation(d)
                codes, out = Codes(block, turn), []
                for query_id, query in zip(query_ids, asked_for):
                    low, high = codes.bounds(query, turn)
                    other = ids != query_id
                    low = low[other]
                    least = np.partition(low, len(low) - k)[len(low) - k] if len(low) > k else -np.inf
                    kept = np.flatnonzero(other & (high >= least))
                    exact = (block[kept] * query).sum(axis=1)
                    best = np.lexsort((ids[kept], -exact))[:k]
                    out.append((np.full(len(best), query_id), ids[kept][best], exact[best]))
                yield pa.record_batch(
                    [pa.array(np.concatenate(column)) for column in zip(*out)], ["query_id", "vec_id", "score"])

    found = met.select("dimensions", "base_ids", "base_values", "query_ids", "query_values").mapInArrow(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
