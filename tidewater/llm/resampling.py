"""Drawing the documents that look most like a target collection.

Words and short runs of words are hashed into buckets. A bucket's gain says how
much likelier it is in the target than in the corpus; a document's weight is
the sum over its runs. Adding Gumbel noise, fixed by the document's id, and
taking the highest scores draws documents without replacement in proportion to
their importance.

To find the lowest score that is drawn, a quantile sketch brackets it. Exact
counts outside the bracket show whether it holds the cutoff; if not, it is
widened. Only the rows inside are sorted for the cutoff.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.spans import split_spans, text_blocks
from tidewater.llm.tables import stored
from tidewater.operators.ordering import number_rows
from tidewater.session import read_table, spread

BYTES = np.arange(256)
LOWER = np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES).astype(np.uint8)
# All bytes but digits, a-z and those of letters and signs beyond ASCII.
BETWEEN_WORDS = (BYTES < 0x80) & ~((BYTES >= 48) & (BYTES <= 57)) & ~((BYTES >= 97) & (BYTES <= 122))
# The reversed polynomial of CRC-32.
POLYNOMIAL = 0xEDB88320
ALL_BITS = np.uint32(0xFFFFFFFF)
LONG_WORD = 64


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(POLYNOMIAL), table >> 1)
    return table


CRC_TABLE = _crc_table()


def extend_checksums(checksums: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 values continued over the bytes of one span each, all spans side by side."""
    out = checksums.copy()
    for i in np.flatnonzero(end - start > LONG_WORD).tolist():
        out[i] = zlib.crc32(data[start[i] : end[i]].tobytes(), int(checksums[i]))
    short = np.flatnonzero(end - start <= LONG_WORD)
    short = short[np.argsort((start - end)[short], kind="stable")]
    at, length, state = start[short], (end - start)[short], checksums[short] ^ ALL_BITS
    for n in np.searchsorted(-length, -np.arange(length.max(initial=0)), "left").tolist():
        state[:n] = CRC_TABLE[(state[:n] ^ data[at[:n]]) & np.uint32(255)] ^ (state[:n] >> np.uint32(8))
        at = at + 1
    out[short] = state ^ ALL_BITS
    return out


def run_buckets(texts: pa.Array, longest_run: int, buckets: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """``(first row, end row, words per row, row, bucket)`` of all runs of 1 to ``longest_run`` words, block by block."""
    for first, end, data, offsets in text_blocks(texts):
        data = LOWER[data]
        start, stop, row = split_spans(data, offsets, BETWEEN_WORDS)
        checksums = extend_checksums(np.zeros(len(start), np.uint32), data, start, stop)
        rows, found = [row], [checksums % np.uint32(buckets)]
        space = np.full(1, 32, np.uint8)
        for n in range(1, longest_run):
            going = np.flatnonzero(row[: len(row) - n] == row[n:])
            nothing = np.zeros(len(going), np.int64)
            checksums = extend_checksums(checksums[going], space, nothing, nothing + 1)
            checksums = extend_checksums(checksums, data, start[going + n], stop[going + n])
            rows.append(row[going])
            found.append(checksums % np.uint32(buckets))
            # Runs that end with their text can't go on; they keep a place so that numbering holds.
            kept = np.zeros(len(start), np.uint32)
            kept[going] = checksums
            checksums = kept
        yield first, end, np.bincount(row, minlength=end - first), np.concatenate(rows), np.concatenate(found)


def bucket_counts(docs: DataFrame, text_column: str = "text", longest_run: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many runs of words of all ``docs`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, _, _, found in run_buckets(batch.column(0), longest_run, buckets):
                total += np.bincount(found, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    counted = docs.select(F.col(text_column).alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total[counted.column("bucket").to_numpy()] = counted.column("n").to_numpy()
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1,000 times the logarithm of how much likelier it is in the target, rounded down; each bucket counts one more than it has."""
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest_run: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, words, features, weight)`` per document; a null text, or one without words, has none and weight 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, words, row, bucket in run_buckets(batch.column(1), longest_run, len(gains)):
                weight = np.zeros(end - first, np.int64)
                np.add.at(weight, row, gains[bucket])
                columns = [words, np.bincount(row, minlength=end - first), weight]
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], *(pa.array(c.astype(np.int64)) for c in columns)], ["id", "words", "features", "weight"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, words long, features long, weight long")


def gumbel_noise(name: Column, seed: int) -> Column:
    """1,000 times a Gumbel variate, rounded down, that depends on ``seed`` and the text of ``name`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(name.cast("string"), F.lit(""))).cast("binary"), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(2.0**32)
    return F.floor(-1000 * F.log(-F.log(drawn)))


def rank_highest(scored: DataFrame, count: int, width: float = 0.005) -> DataFrame:
    """``scored (id, score, ...)`` with ``rank`` 1 to ``count`` for the highest scores and null for the rest.

    Ties go to smaller ids; of rows alike in both, any. ``width`` is the part
    of all rows that the bracket around the cutoff reaches to each side at first.
    """
    rows = scored.count()
    count = min(count, rows)
    if not count:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    order = [F.desc("score"), F.asc_nulls_last("id")]
    while True:
        share = 1 - count / rows
        ends = [max(0.0, share - width), min(1.0, share + width)]
        low, high = scored.agg(F.percentile_approx("score", ends, int(min(1e6, 4 / width)))).first()[0]
        above, inside = scored.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < count <= above + inside:
            break
        width = min(1.0, 4 * width)
    bracket = number_rows(scored.where(F.col("score").between(low, high)), order, name="rank").withColumn("rank", F.col("rank") + above)
    bracket = bracket.withColumn("rank", F.when(F.col("rank") <= count, F.col("rank")))
    surely = number_rows(scored.where(F.col("score") > high), order, name="rank")
    return bracket.unionByName(surely).unionByName(scored.where(F.col("score") < low).withColumn("rank", F.lit(None).cast("long")))


def resampled_documents(spark: SparkSession, folder: str, share: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the tenth that is drawn for it.

    Documents of fewer than 20 words are weighed, but not drawn.
    """
    docs = spread(read_table(spark, folder, "documents").select("doc_id", "text"))
    gains = bucket_gains(bucket_counts(docs), bucket_counts(read_table(spark, folder, "benchmark")))
    scored = stored(weigh(docs, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed)), "scored")
    long = scored.where(F.col("words") >= least_words)
    ranked = rank_highest(long, long.count() * share // 100).unionByName(scored.where(F.col("words") < least_words).withColumn("rank", F.lit(None).cast("long")))
    return ranked.select(F.col("id").alias("doc_id"), F.col("features").alias("n_features"), "weight", "score", "rank")
