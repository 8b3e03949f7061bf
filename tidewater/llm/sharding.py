"""Assignment of rows to shards by jump consistent hashing.

The key and the number of shards alone decide a row's shard, with no table of
ring positions. When one more shard is appended, only its fair share of rows
moves, all of them into the new shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import read_table

ROWS_PER_BUCKET = 1_000_000
LEAST_BUCKETS = 64


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard (0 to ``shards - 1``) of each unsigned 64-bit key.

    A key draws the shard counts at which it would move, one after another;
    its shard is the last that it moved to within ``shards``.
    """
    state, shard, following = keys.copy(), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = following[moving]
        drawn = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        state[moving] = drawn
        following[moving] = ((shard[moving] + 1) * (float(1 << 31) / ((drawn >> np.uint64(33)).astype(np.float64) + 1))).astype(np.int64)
        moving = moving[following[moving] < shards]
    return shard


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """``rows`` with ``shard``, ``slot`` and ``grown_shard``.

    ``slot`` numbers the rows of a shard from 0 without gaps, in an order of
    hash buckets, then of the key and the other columns. ``grown_shard`` is the
    shard with one shard more. Null keys share one shard. Columns of these
    names are replaced.

    No task has to hold a shard: rows are numbered within hash buckets, of
    which there are enough for the table, and bucket totals give the offsets.
    """
    rows = rows.drop("shard", "slot", "grown_shard")
    buckets = max(LEAST_BUCKETS, rows.count() // (shards * ROWS_PER_BUCKET))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False).view(np.uint64)
            placed = [pa.array(jump_hash(keys, n).astype(np.int32)) for n in (shards, shards + 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *placed], [*batch.schema.names, "shard", "grown_shard"])

    hashed = rows.withColumn("_hash", F.xxhash64(key))
    placed = hashed.mapInArrow(run, f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in hashed.schema)}, shard int, grown_shard int")
    placed = placed.withColumn("_bucket", F.pmod(F.xxhash64("_hash", F.lit("slot")), F.lit(buckets)))
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "_bucket").count().select("shard", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("shard", "_bucket").orderBy(key, *(c for c in rows.columns if c != key))
    return (
        placed.withColumn("_number", F.row_number().over(within))
        .join(F.broadcast(offsets), ["shard", "_bucket"])  # at most one row per shard and bucket
        .select(*rows.columns, "shard", (F.col("_before") + F.col("_number") - 1).alias("slot"), "grown_shard")
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """The shard and slot of every document, with its size and checksum, keyed by document id."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(docs, "doc_id", shards)
