"""Near-duplicate documents by circulant MinHash, with every link confirmed on full shingle sets.

Documents are linked when the Jaccard similarity of their word-shingle sets
reaches a threshold; linked documents form groups, and one document of each
group is kept.

1. Every text becomes a set of hashed shingles and a MinHash signature. The
   signature needs two permutations only: one scatters the shingles over a
   circle, the other is shifted along it by one place per coordinate.
2. Texts with equal sets are one class from here on, represented by the
   smallest id, so thousands of copies cost no more than one text.
3. Classes that agree in a band of their signatures are candidates. Chains of
   candidates form clusters; no pair is written out.
4. Within a cluster all sets are compared. Large clusters are cut into tiles
   by set size and hash, and tiles whose sizes could meet the threshold are
   compared with each other, each combination in a task of its own.
5. The confirmed links give the groups.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.graph import connected_components
from tidewater.llm.spans import FOLDED_BYTE_VALUES, WHITE_SPACE, mixed, span_hashes, split_spans, text_blocks
from tidewater.session import materialize, read_table

CIRCLE = 1 << 22
TILE_SHINGLES = 1 << 18


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Per text, its distinct shingles as sorted 64-bit hashes.

    Words are runs without ASCII white space, compared without regard to the
    case of A-Z. A text of fewer than ``words`` words has its whole sequence as
    one shingle; one without words has none.
    """
    for first, end, data, offsets in text_blocks(texts):
        start, stop, row = split_spans(data, offsets, WHITE_SPACE)
        hashes = span_hashes(data, start, stop, FOLDED_BYTE_VALUES)
        bounds = np.searchsorted(row, np.arange(end - first + 1))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            n = min(words, b - a)
            if not n:
                yield hashes[:0]
                continue
            rolling = np.zeros(b - a - n + 1, np.uint64)
            for i in range(n):
                rolling = mixed(rolling + hashes[a + i : b - n + 1 + i] + np.uint64(n))
            yield np.unique(rolling)


@cache
def _permutations(coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and every run of ``coordinates`` places of the shifted one."""
    random = np.random.default_rng(11)
    scatter = random.permutation(CIRCLE).astype(np.uint32)
    shifted = random.permutation(CIRCLE).astype(np.uint32)
    around = np.concatenate([shifted, shifted[: coordinates - 1]])
    return scatter, np.lib.stride_tricks.sliding_window_view(around, coordinates)


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """The circulant MinHash signature of a non-empty set of hashed shingles."""
    scatter, windows = _permutations(coordinates)
    places = scatter[shingles & np.uint64(CIRCLE - 1)]
    best = windows[places[0]].copy()
    for i in range(0, len(places), 4096):
        np.minimum(best, windows[places[i : i + 4096]].min(axis=0), out=best)
    return best


def _sketches(words: int, bands: int, rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    weights = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, keys = [], [], []
            for shingles in shingle_sets(batch.column(1), words):
                sizes.append(len(shingles))
                prints.append((shingles.sum(dtype=np.uint64), mixed(shingles).sum(dtype=np.uint64)))
                if len(shingles):
                    scaled = signature(shingles, bands * rows).astype(np.uint64) * weights
                    keys.append(mixed(scaled.reshape(bands, rows).sum(axis=1, dtype=np.uint64) + np.arange(bands, dtype=np.uint64)))
            prints = np.array(prints, np.uint64).reshape(-1, 2).view(np.int64)
            sizes = np.array(sizes, np.int64)
            offsets = np.concatenate([[0], np.cumsum(np.where(sizes > 0, bands, 0))]).astype(np.int32)
            flat = np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(prints[:, 0]), pa.array(prints[:, 1]), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
                ["id", "n_shingles", "print_1", "print_2", "bands"],
            )

    return run


def _with_sets(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replaces the text in column 2 by the bytes of its shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column(2), words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), sets], ["id", "tile", "shingles"])

    return run


def linked_to(ids: np.ndarray, sets: list[np.ndarray], threshold: int) -> np.ndarray:
    """For each set, the smallest id that it reaches over links among these sets.

    Intersections are counted over an inverted index. Documents already known
    to be in one group are not compared again with each other.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    starts = np.flatnonzero(np.concatenate([[True], flat[1:] != flat[:-1]]))
    counts = np.diff(np.append(starts, len(flat)))
    shared = np.repeat(counts > 1, counts)
    flat, owner = flat[shared], owner[shared]
    group = np.arange(len(sets))
    for i, shingles in enumerate(sets):
        low, high = np.searchsorted(flat, shingles, "left"), np.searchsorted(flat, shingles, "right")
        spans = high - low
        if not spans.any():
            continue
        at = np.repeat(low - np.concatenate([[0], np.cumsum(spans)[:-1]]), spans) + np.arange(spans.sum())
        common = np.bincount(owner[at], minlength=len(sets))
        links = 100 * common >= threshold * (sizes + sizes[i] - common)
        links[i] = True
        met = np.unique(group[links])
        if len(met) > 1:
            group[np.isin(group, met)] = met[0]
    smallest = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(smallest, group, ids)
    return smallest[group]


def _confirmed(threshold: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links ``(a, b)`` of each tile; the rows of a tile follow one another."""

    def links(tile: list[tuple[int, bytes]]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array([i for i, _ in tile], np.int64)
        to = linked_to(ids, [np.frombuffer(s, np.uint64) for _, s in tile], threshold)
        return ids[to != ids], to[to != ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, tile = None, []
        for batch in batches:
            found = []
            for i, key, shingles in zip(*(c.to_pylist() for c in batch.columns)):
                if key != current:
                    found += [links(tile)] if len(tile) > 1 else []
                    current, tile = key, []
                tile.append((i, shingles))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["a", "b"])
        if len(tile) > 1:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in links(tile)], ["a", "b"])

    return run


def _tiles(clusters: DataFrame, threshold: int, tile_shingles: int) -> DataFrame:
    """``(id, tile)``: every two members of a cluster that could be linked meet in at least one tile.

    A cluster of at most ``tile_shingles`` shingles is one tile. A larger one
    is cut by set size: linked sets lie in the same or in neighbouring size
    classes, as each class spans the ratio of the threshold. A class too large
    for a tile is cut further by hash.
    """
    size_class = F.floor(F.log("n_shingles") / math.log(100 / threshold)).cast("int")
    members = clusters.withColumn("size_class", size_class)
    totals = members.groupBy("cluster", "size_class").agg(F.sum("n_shingles").alias("total"))
    whole = totals.groupBy("cluster").agg(F.sum("total").alias("whole"), F.map_from_entries(F.collect_list(F.struct("size_class", "total"))).alias("totals"))
    parts = lambda c: F.ceil(F.coalesce(F.element_at("totals", c), F.lit(0)) * 2 / tile_shingles).cast("int")
    own = F.pmod(F.xxhash64("id"), parts(F.col("size_class"))).cast("int")
    meets = lambda low, low_part, high, high_part: F.struct(low.alias("low"), low_part.alias("low_part"), high.alias("high"), high_part.alias("high_part"))
    c, up, down = F.col("size_class"), F.col("size_class") + 1, F.col("size_class") - 1
    each = lambda n: F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    within = F.transform(each(parts(c)), lambda p: meets(c, F.least(p, own), c, F.greatest(p, own)))
    above = F.transform(each(parts(up)), lambda p: meets(c, own, up, p))
    below = F.transform(each(parts(down)), lambda p: meets(down, p, c, own))
    nowhere = F.lit(-1)
    return members.join(whole, "cluster").select(
        "id",
        "cluster",
        F.explode(F.when(F.col("whole") <= tile_shingles, F.array(meets(nowhere, nowhere, nowhere, nowhere))).otherwise(F.concat(within, above, below))).alias("part"),
    ).select("id", F.xxhash64("cluster", "part").alias("tile"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, threshold: int = 80, bands: int = 32, rows: int = 4, tile_shingles: int = TILE_SHINGLES) -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` per document.

    Documents are linked when ``100 * intersection >= threshold * union`` for
    their sets of ``words``-word shingles; ``component_id`` is the smallest id
    reachable over links, and a document is kept if that is its own id. With 32
    bands of 4 rows a pair at a similarity of 0.8 is missed as a candidate with
    a chance of 5e-8.

    Null and blank texts have no shingles and are linked with nothing. Rows
    that repeat an id count as one document and are all returned; rows with a
    null id are kept, with a null component.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = "id long, n_shingles long, print_1 long, print_2 long, bands array<long>"
    sketches = materialize(texts.mapInArrow(_sketches(words, bands, rows), schema))
    same_set = ["n_shingles", "print_1", "print_2"]
    classes = materialize(sketches.where("n_shingles > 0").groupBy(same_set).agg(F.min("id").alias("first")).where("first is not null"))

    heads = sketches.join(classes.select(F.col("first").alias("id"), *same_set), ["id", *same_set], "left_semi")
    buckets = heads.select("id", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a < last").drop("last")
    clusters = connected_components(buckets.join(shared, "band").select("a", F.col("id").alias("b")))

    members = clusters.select(F.col("node").alias("id"), F.col("component").alias("cluster")).join(classes.select(F.col("first").alias("id"), "n_shingles"), "id")
    tiles = _tiles(members, threshold, tile_shingles)
    sets = texts.join(tiles, "id").select("id", "tile", "text").mapInArrow(_with_sets(words), "id long, tile long, shingles binary")
    links = sets.repartition("tile").sortWithinPartitions("tile").mapInArrow(_confirmed(threshold), "a long, b long")
    components = connected_components(links)

    of_class = classes.join(components.withColumnRenamed("node", "first"), "first", "left").select(*same_set, F.coalesce("component", "first").alias("component_id"))
    return (
        sketches.drop("bands")
        .join(of_class, same_set, "left")
        .select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its near-duplicate group, over 3-word shingles at a similarity of 0.85."""
    docs = read_table(spark, folder, "documents")
    return near_duplicates(docs, words=3, threshold=85).withColumnRenamed("id", "doc_id")
