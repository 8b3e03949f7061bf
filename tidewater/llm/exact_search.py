"""Exact search for the largest inner products by branch and bound over columns.

Vectors are laid out by dimension. Scores grow one block of dimensions at a
time; what a candidate can still gain or lose is bounded by the mass (squared
length) that it and the query have left. Candidates that can't reach the best
any more are dropped, and the rest are compacted before the next block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.vectors import matrix, most_components, usable_vectors
from tidewater.session import read_table

BLOCK_VALUES = 1 << 18
DIMENSIONS_AT_ONCE = 8
EXACT_IN_DOUBLE = 2.0**53
LONG = np.iinfo(np.int64)


class Columns:
    """Candidates laid out by dimension; all components are whole numbers."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.by_dimension = ids, np.ascontiguousarray(rows.T)
        self.blocks = [slice(a, a + DIMENSIONS_AT_ONCE) for a in range(0, rows.shape[1], DIMENSIONS_AT_ONCE)]
        self.mass = np.array([np.einsum("ij,ij->j", self.by_dimension[b], self.by_dimension[b]) for b in self.blocks])
        self.largest = np.abs(rows).max(initial=0)

    def best(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, list[int]]:
        """Ids and scores of the ``k`` largest inner products with ``query``, leaving out ``own_id``; ties go to smaller ids."""
        alive = np.flatnonzero(self.ids != own_id)
        if np.abs(query).max() * self.largest * len(query) >= EXACT_IN_DOUBLE:
            whole = [int(x) for x in query]
            scores = [sum(a * int(b) for a, b in zip(whole, self.by_dimension[:, i].tolist())) for i in alive]
            found = sorted(zip((-min(max(s, LONG.min), LONG.max) for s in scores), self.ids[alive].tolist()))[:k]
            return np.array([i for _, i in found], np.int64), [-s for s, _ in found]
        scores, left = np.zeros(len(alive)), self.mass.sum(axis=0)[alive]
        query_mass = np.array([query[b] @ query[b] for b in self.blocks])
        query_left = query_mass.sum()
        for n in np.argsort(-query_mass, kind="stable"):
            scores += query[self.blocks[n]] @ self.by_dimension[self.blocks[n]][:, alive]
            left -= self.mass[n][alive]
            query_left -= query_mass[n]
            if len(alive) > k:
                reach = np.sqrt(max(query_left, 0.0) * np.maximum(left, 0.0)) * (1 + 1e-9) + 1
                certain = np.partition(scores - reach, len(alive) - k)[len(alive) - k]
                stay = scores + reach >= certain
                if stay.mean() < 0.8:
                    alive, scores, left = alive[stay], scores[stay], left[stay]
        order = np.lexsort((self.ids[alive], -scores))[:k]
        return self.ids[alive[order]], scores[order].astype(np.int64).tolist()


def _blocks(dimensions: int) -> callable:
    """Packs rows ``(id, vector)`` into blocks of ids and whole-number components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(1, BLOCK_VALUES // dimensions)
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                ids, rows = part.column(0).to_numpy(), np.floor(1024 * matrix(part.column(1), dimensions))
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (ids, rows)], ["ids", "components"])

    return run


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` rows of ``vectors`` with the largest inner product for each of ``queries``.

    Components are scaled to ``floor(1024 * x)``, so scores are whole numbers
    (held at the limits of a long). A query's own row (equal id) is left out,
    ties go to smaller ids, and ranks start at 1. Vectors that are null or
    empty, or have null or non-finite components, take no part. Shorter
    vectors are taken to end in zeros. Rows that repeat an id count one by one.

    Both sides are packed into blocks of bounded size. Blocks of vectors are
    dealt to slots and the (few) blocks of queries are sent to every slot, so
    that each block of vectors meets each block of queries once.
    """
    vectors, queries = usable_vectors(vectors, id_column, vector_column), usable_vectors(queries, id_column, vector_column)
    dimensions = max(1, most_components(vectors), most_components(queries))
    slots = 2 * int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                ids, rows, query_ids, query_rows = (np.frombuffer(x.as_buffer(), t) for x, t in zip(row, ("i8", "f8", "i8", "f8")))
                columns = Columns(ids, rows.reshape(-1, dimensions))
                found = [(q, *columns.best(q, x, k)) for q, x in zip(query_ids.tolist(), query_rows.reshape(-1, dimensions))]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64)),
                        pa.array(np.concatenate([i for _, i, _ in found])),
                        pa.array([s for _, _, scores in found for s in scores], pa.int64()),
                    ],
                    ["query_id", "id", "score"],
                )

    packed = "ids binary, components binary"
    dealt = vectors.mapInArrow(_blocks(dimensions), packed).withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(slots)))
    asked = queries.mapInArrow(_blocks(dimensions), packed).select(
        F.col("ids").alias("query_ids"), F.col("components").alias("query_components"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long"))).alias("slot")
    )
    met = dealt.join(asked, "slot").select("ids", "components", "query_ids", "query_components")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = met.mapInArrow(run, "query_id long, id long, score long").withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth embedding, the 10 others with the largest inner product."""
    vectors = read_table(spark, folder, "embeddings")
    return largest_products(vectors, vectors.where("vec_id % 100 = 0")).withColumnRenamed("id", "vec_id")
