"""Approximate nearest neighbours by cosine, from a forest of random-projection trees.

Each tree halves the vectors again and again by random planes. A query walks
all trees through one shared priority queue: the side it lies on first, then
the far sides of the planes it is closest to. All vectors in the leaves that it
reaches are then ranked exactly.

The planes are fitted on a bounded sample; every vector is put into the leaves.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.vectors import matrix, most_components, usable_vectors
from tidewater.session import read_table

SAMPLE_ROWS = 20_000
SAMPLE_PER_LEAF = 8
QUERY_COMPONENTS = 1 << 22
SCORED_ROWS = 1024
# Decimals to which components, as parts of the largest, agree in vectors of one direction.
SAME_DIRECTION = 10
# Trees have at most 2^5 leaves, so that a query's visits don't grow with the table; large leaves are cut into slices.
DEEPEST = 5
SLICE_ROWS = 1 << 20
NO_ID = np.iinfo(np.int64).max


@dataclass
class Forest:
    """Complete binary trees of one depth; node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    depth: int
    planes: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, depth: int) -> Forest:
        """Planes between two random rows of each node's sample, at the median of their sides."""
        random = np.random.default_rng(17)
        nodes = (1 << depth) - 1
        planes, thresholds = np.zeros((trees, nodes, sample.shape[1])), np.zeros((trees, nodes))
        for tree in range(trees):
            members = [np.arange(len(sample))]
            for node in range(nodes):
                rows = members[node]
                plane = random.normal(size=sample.shape[1])
                if len(rows) > 1:
                    a, b = random.choice(rows, 2, replace=False)
                    plane = sample[a] - sample[b] if (sample[a] != sample[b]).any() else plane
                plane = plane / np.linalg.norm(plane)
                sides = sample[rows] @ plane
                planes[tree, node], thresholds[tree, node] = plane, np.median(sides) if len(rows) else 0.0
                members += [rows[sides < thresholds[tree, node]], rows[sides >= thresholds[tree, node]]]
        return cls(depth, planes, thresholds)

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row in each tree, numbered over all trees."""
        out = np.zeros((len(rows), len(self.planes)), np.int64)
        for tree, (planes, thresholds) in enumerate(zip(self.planes, self.thresholds)):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (np.einsum("ij,ij->i", rows, planes[node]) >= thresholds[node])
            out[:, tree] = (tree << self.depth) + node - ((1 << self.depth) - 1)
        return out

    def reached(self, query: np.ndarray, probes: int) -> list[int]:
        """The ``probes`` leaves nearest to a query, over all trees."""
        inner = (1 << self.depth) - 1
        sides = self.planes @ query - self.thresholds
        queue, found = [(-math.inf, tree, 0) for tree in range(len(self.planes))], []
        while queue and len(found) < probes:
            distance, tree, node = heapq.heappop(queue)
            while node < inner:
                side = float(sides[tree, node])
                near, far = (2 * node + 2, 2 * node + 1) if side >= 0 else (2 * node + 1, 2 * node + 2)
                heapq.heappush(queue, (max(distance, abs(side)), tree, far))
                node = near
            found.append((tree << self.depth) + node - inner)
        return found


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows at length 1, scaled first so that no square over- or underflows."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _padded(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of at most ``width`` ids as rows that end in ``NO_ID``."""
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.full((len(lists), width), NO_ID)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


class Leaders:
    """The ``most`` best scores so far of each query in one leaf, and whose they are."""

    def __init__(self, most: int, dimensions: int):
        self.most, self.queries, self.points = most, np.zeros(0, np.int64), np.zeros((0, dimensions))
        self.scores, self.ids = np.zeros((0, most)), np.zeros((0, most), np.int64)

    def ask(self, queries: np.ndarray, points: np.ndarray) -> None:
        """Add queries, before any entry is met."""
        self.queries, self.points = np.concatenate([self.queries, queries]), np.concatenate([self.points, points])
        self.scores, self.ids = np.full((len(self.queries), self.most), -np.inf), np.full((len(self.queries), self.most), NO_ID)

    def meet(self, ids: np.ndarray, rows: np.ndarray) -> None:
        """Score entries, each with the ids of its vectors in ascending order; entries come by their first ids."""
        for at, q in product(range(0, len(rows), SCORED_ROWS), range(0, len(self.queries), SCORED_ROWS)):
            some = slice(q, q + SCORED_ROWS)
            scores = self.points[some] @ rows[at : at + SCORED_ROWS].T
            best = np.argsort(-scores, axis=1, kind="stable")[:, : self.most]
            new_ids = ids[best + at].reshape(len(scores), -1)
            new_scores = np.where(new_ids == NO_ID, -np.inf, np.repeat(np.take_along_axis(scores, best, 1), ids.shape[1], axis=1))
            all_ids, all_scores = np.hstack([self.ids[some], new_ids]), np.hstack([self.scores[some], new_scores])
            order = np.lexsort((all_ids, -all_scores), axis=1)[:, : self.most]
            self.ids[some], self.scores[some] = (np.take_along_axis(x, order, 1) for x in (all_ids, all_scores))

    def found(self) -> pa.RecordBatch:
        row, place = np.nonzero(self.scores > -np.inf)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (self.queries[row], self.scores[row, place], self.ids[row, place])], ["query_id", "score", "id"])


def nearest_by_cosine(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    trees: int = 6,
    leaf_rows: int = 128,
    probe_share: float = 1.5,
    sample_rows: int = SAMPLE_ROWS,
    query_components: int = QUERY_COMPONENTS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """``(query_id, rank, id, score)``: for each of ``queries``, the ``k`` rows of ``vectors`` found nearest by cosine.

    A query's own row (equal id) is left out, ties go to smaller ids, and ranks
    start at 1. Vectors that are null, empty or zero, or have null or
    non-finite components, take no part. Shorter vectors are taken to end in
    zeros.

    Vectors of one direction are one entry of the index with its ``k + 1``
    smallest ids, the only ones that can be among the nearest ``k``; a leaf thus
    can't fill up with copies. Rows that repeat an id count as one neighbour. ``sample_rows`` bounds the sample that the trees are fitted on.
    A query reaches ``probe_share`` times as many leaves as one tree has, over
    all trees. Vectors with little structure need a share above 1 for a recall
    of 0.9, which means scoring most of them; clustered ones need far less.

    Queries are dealt into blocks of about ``query_components`` vector
    components, and each leaf meets each block on its own, so the memory of a
    task doesn't grow with the number of queries.
    """
    some = F.exists("vector", lambda x: x != 0)
    vectors, queries = (usable_vectors(x, id_column, vector_column).where(some) for x in (vectors, queries))
    longest = F.array_max(F.transform("vector", F.abs))
    directed = vectors.withColumn("direction", F.transform("vector", lambda x: F.round(x / longest, SAME_DIRECTION)))
    alike = Window.partitionBy("direction").orderBy("id")
    entries = directed.withColumn("_copy", F.row_number().over(alike)).where(F.col("_copy") <= k + 1)
    entries = entries.groupBy("direction").agg(F.min_by("vector", "id").alias("vector"), F.sort_array(F.collect_list("id")).alias("ids"))

    dimensions = max(1, most_components(vectors), most_components(queries))
    sample = entries.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(sample_rows).toArrow().column(0).combine_chunks()
    blocks = max(1, math.ceil(queries.count() * dimensions / query_components))
    count = vectors.count()
    depth = min(DEEPEST, int(math.log2(max(1, min(count / leaf_rows, len(sample) / SAMPLE_PER_LEAF)))))
    slices = math.ceil(max(1, count) / 2**depth / SLICE_ROWS)
    probes = math.ceil(probe_share * 2**depth)
    forest = Forest.fit(_unit(matrix(sample, dimensions)) if len(sample) else np.zeros((0, dimensions)), trees, depth)
    planted = vectors.sparkSession.sparkContext.broadcast(forest)  # its size follows from the sample's bound

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = planted.value.leaves(_unit(matrix(batch.column("vector"), dimensions)))
            if depth == 0:
                leaves = leaves[:, :1]
            row = np.repeat(np.arange(len(batch)), leaves.shape[1])
            kept = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(leaves.ravel()), pa.array(np.ones(len(row), np.int32)), kept.column("ids"), kept.column("vector")], names)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reached = [planted.value.reached(x, probes) if depth else [0] for x in _unit(matrix(batch.column("vector"), dimensions))]
            kept = batch.take(pa.array(np.repeat(np.arange(len(batch)), [len(x) for x in reached])))
            leaves = np.concatenate([np.array(x, np.int64) for x in reached])
            yield pa.RecordBatch.from_arrays([pa.array(leaves), pa.array(np.zeros(len(leaves), np.int32)), kept.column("ids"), kept.column("vector")], names)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Within a leaf and block the queries come first; the leaf's entries follow and are scored as they arrive."""
        current, leaders = None, None
        for batch in batches:
            leaf, kind = batch.column("leaf").to_numpy(), batch.column("kind").to_numpy()
            rows = _unit(matrix(batch.column("vector"), dimensions))
            ids = _padded(batch.column("ids"), k + 1)
            bounds = np.flatnonzero(np.concatenate([[True], (leaf[1:] != leaf[:-1]) | (kind[1:] != kind[:-1]), [True]]))
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                if leaf[a] != current:
                    if leaders:
                        yield leaders.found()
                    current, leaders = leaf[a], Leaders(k + 1, dimensions)
                if kind[a] == 0:
                    leaders.ask(ids[a:b, 0], rows[a:b])
                else:
                    leaders.meet(ids[a:b], rows[a:b])
        if leaders:
            yield leaders.found()

    names = ["leaf", "kind", "ids", "vector"]
    schema = "leaf long, kind int, ids array<long>, vector array<double>"
    indexed = entries.select("ids", "vector").mapInArrow(index, schema)
    asked = queries.select(F.array("id").alias("ids"), "vector").mapInArrow(ask, schema)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("ids"), F.lit(n)).cast("int")
    indexed = indexed.withColumn("slice", dealt(slices)).withColumn("block", every(blocks))
    asked = asked.withColumn("slice", every(slices)).withColumn("block", dealt(blocks))
    # One number for leaf, slice and block.
    place = (F.col("leaf") * slices + F.col("slice")) * blocks + F.col("block")
    met = indexed.union(asked).withColumn("leaf", place).drop("slice", "block")
    met = met.repartition("leaf").sortWithinPartitions("leaf", "kind", "ids")
    found = met.mapInArrow(rank, "query_id long, score double, id long").where("id <> query_id")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = found.groupBy("query_id", "id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(nearest))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding, the 5 others found nearest by cosine."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_by_cosine(vectors, vectors.where("vec_id % 50 = 0")).withColumnRenamed("id", "vec_id")
