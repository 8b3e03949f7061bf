"""Removal of passages that a document shares, line by line, with an earlier one.

A passage is a run of successive lines with enough words. Documents that share
one are found by the hash of its lines: each later document is paired with the
first one that has the run, so a passage in thousands of documents gives
thousands of pairs and not millions, and a short common line gives none. Each
pair is aligned by patience diff: runs that are unique in both documents and in
the same order anchor the alignment, which then grows over equal neighbours.
Runs that the order leaves out, because a passage moved or recurs within the
text, are matched after that. Aligned blocks are deleted from the later
document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.spans import LINE_FEED, WHITE_SPACE, span_hashes, split_spans, text_blocks
from tidewater.llm.tables import stored
from tidewater.session import read_table

BLOCK_WORDS = 20
KEY = "struct<id: bigint, version: bigint>"
# An odd number, so that its powers have inverses among 64-bit integers.
BASE = 0x9E3779B97F4A7C15


def run_hashes(hashes: np.ndarray, words: np.ndarray, place: np.ndarray, block_words: int) -> np.ndarray:
    """Per line, a hash of the shortest run of lines from it on that has ``block_words`` words.

    ``place`` holds the first line of each text, and the number of lines. The
    hash is 0 at blank lines and where the text has too few words left.
    """
    n = len(hashes)
    powers = np.cumprod(np.full(n, BASE, np.uint64))
    inverse = np.cumprod(np.full(n, pow(BASE, -1, 2**64), np.uint64))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes.view(np.uint64) * powers)])
    before = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    end = np.searchsorted(before, before[:-1] + block_words)
    whole = (end <= np.repeat(place[1:], np.diff(place))) & (words > 0)
    return np.where(whole, (sums[np.minimum(end, n)] - sums[:-1]) * inverse, np.uint64(0)).view(np.int64)


def _lines(batches: Iterator[pa.RecordBatch], block_words: int) -> Iterator[pa.RecordBatch]:
    """``(id, hashes, runs)``: per text, a hash of each line, 0 if blank, and of the run of lines from it on."""
    for batch in batches:
        for first, end, data, offsets in text_blocks(batch.column(1)):
            feeds = np.flatnonzero(LINE_FEED[data])
            before = np.searchsorted(feeds, offsets)
            lines = np.diff(before) + 1
            place = np.concatenate([[0], np.cumsum(lines)])
            line_of = lambda start, row: place[row] + np.searchsorted(feeds, start) - before[row]
            hashes, words = np.zeros(place[-1], np.int64), np.zeros(place[-1], np.int32)
            start, stop, row = split_spans(data, offsets, LINE_FEED)
            hashes[line_of(start, row)] = span_hashes(data, start, stop).view(np.int64)
            start, _, row = split_spans(data, offsets, WHITE_SPACE)
            np.add.at(words, line_of(start, row), 1)
            hashes[words == 0] = 0
            at = pa.array(place.astype(np.int32))
            lists = [pa.ListArray.from_arrays(at, pa.array(values)) for values in (hashes, run_hashes(hashes, words, place, block_words))]
            yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], *lists], ["id", "hashes", "runs"])


def common_lines(earlier: list[int], earlier_runs: list[int], later: list[int], later_runs: list[int]) -> list[int]:
    """The lines of ``later`` in blocks that it shares with ``earlier``; both are given by the hashes of ``_lines``."""
    places = {run: j for j, run in reversed(list(enumerate(earlier_runs))) if run}
    shared = [(i, places[run]) for i, run in enumerate(later_runs) if run in places]
    counts = Counter(earlier_runs), Counter(later_runs)
    unique = [(i, j) for i, j in shared if all(count[later_runs[i]] == 1 for count in counts)]
    found = [False] * len(later)
    for i, j in _in_order(unique) + shared:
        if found[i]:
            continue
        start, other = i, j
        while start and other and not found[start - 1] and later[start - 1] == earlier[other - 1]:
            start, other = start - 1, other - 1
        while start < len(later) and other < len(earlier) and not found[start] and later[start] == earlier[other]:
            found[start] = True
            start, other = start + 1, other + 1
    return [i for i, is_shared in enumerate(found) if is_shared]


def _in_order(anchors: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest chain of ``anchors (i, j)``, given by rising ``i``, in which ``j`` rises too."""
    tails, ends, previous = [], [], []
    for n, (_, place) in enumerate(anchors):
        at = bisect_left(tails, place)
        previous.append(ends[at - 1] if at else -1)
        tails[at : at + 1], ends[at : at + 1] = [place], [n]
    chain, n = [], ends[-1] if ends else -1
    while n >= 0:
        chain.append(anchors[n])
        n = previous[n]
    return chain[::-1]


def document_key(id_column: str, text_column: str) -> Column:
    """What tells documents apart and orders them: the id, then a hash of the text, as an id may have several texts."""
    return F.struct(F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("version"))


def repeated_lines(docs: DataFrame, block_words: int = BLOCK_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, removed)``: line numbers (from 0) to delete, for each document that repeats passages of earlier ones.

    A passage is a block of successive lines, with at least ``block_words``
    words, that an earlier document has too. Lines are parted by line feeds
    and compared by 64-bit hashes. Blank lines are deleted only with a passage.

    The ``id`` returned is that of ``document_key``: different texts with one
    id are documents of their own, ordered by their hashes, and rows that
    repeat both id and text are one document. Null and empty texts and null
    ids take no part.
    """
    texts = docs.where(F.col(id_column).isNotNull() & (F.col(text_column) != "")).select(document_key(id_column, text_column).alias("id"), F.col(text_column).alias("text"))
    lines = stored(texts.mapInArrow(lambda batches: _lines(batches, block_words), f"id {KEY}, hashes array<long>, runs array<long>"), "lines")
    each = lines.select("id", F.explode(F.array_distinct("runs")).alias("run")).where("run <> 0")
    shared = each.groupBy("run").agg(F.min("id").alias("earlier"), F.max("id").alias("last")).where("earlier < last").drop("last")
    pairs = each.join(shared, "run").where("earlier < id").select("id", "earlier").distinct()
    first = lines.select(F.col("id").alias("earlier"), F.col("hashes").alias("earlier_hashes"), F.col("runs").alias("earlier_runs"))
    met = pairs.join(first, "earlier").join(lines, "id")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                ids, *lists = batch.slice(at, 1000).columns
                removed = [common_lines(*pair) for pair in zip(*(column.to_pylist() for column in lists))]
                yield pa.RecordBatch.from_arrays([ids, pa.array(removed, pa.list_(pa.int32()))], ["id", "removed"])

    blocks = met.select("id", "earlier_hashes", "earlier_runs", "hashes", "runs").mapInArrow(align, f"id {KEY}, removed array<int>")
    return blocks.groupBy("id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("removed")))).alias("removed"))


def without_repeated_lines(docs: DataFrame, block_words: int = BLOCK_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with the passages found by ``repeated_lines`` deleted, and their line numbers in ``removed_lines``.

    All rows are returned; one that consists of repeated passages has an empty
    text left. ``removed_lines`` is null where nothing was deleted, and
    replaces a column of that name.
    """
    docs = docs.drop("removed_lines")
    removed = repeated_lines(docs, block_words, id_column, text_column)
    removed = stored(removed.select(F.col("id").alias("_id"), F.col("removed").alias("removed_lines")), "removed-lines")
    kept = F.array_join(F.filter(F.split(text_column, "\n", -1), lambda _, i: ~F.array_contains("removed_lines", i)), "\n")
    # The table of deleted lines grows with the documents, so it is merged with them at every size.
    joined = docs.join(removed.hint("merge"), document_key(id_column, text_column) == F.col("_id"), "left").drop("_id")
    return joined.withColumn(text_column, F.when(F.col("removed_lines").isNull(), F.col(text_column)).otherwise(kept))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages it repeats from earlier ones, and the lines deleted."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select("doc_id", "text", "removed_lines")
