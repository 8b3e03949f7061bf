"""Session-level helpers: table paths, the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import logging
import math
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.schemas import TABLE_SCHEMAS

log = logging.getLogger(__name__)

# Dimension sides are broadcast only when a bounded count proves them small.
DEFAULT_BROADCAST_ROWS = 2_000_000


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder`` (one Parquet file or folder per table)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``, read with its known schema when it has one."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` (a table scan) over the cluster's cores when it has fewer partitions.

    A small table stored as one or two row groups scans in one or two tasks,
    which leaves CPU-heavy parsing on a few cores. Large inputs already have
    more partitions than cores and are returned as they are, with no shuffle.
    """
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    if scan_partitions(df) < target:
        return df.repartition(target)
    return df


def scan_partitions(df: DataFrame) -> int:
    """Partition count of a plain table scan (file splits), without running anything.

    Only for scans and narrow transformations of them: on a plan with
    exchanges, adaptive execution would run the upstream stages to answer.
    """
    return df.rdd.getNumPartitions()


SPLITS_PER_REDUCER = 8


def reducers(spark: SparkSession, splits: int | None = None) -> int:
    """Number of tasks to sort an input of ``splits`` file splits with.

    Each task takes several splits (about 1 GB at the default split size) and
    spills, which keeps the number of shuffle blocks within what a driver can
    track for very large tables.
    """
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil((splits or 0) / SPLITS_PER_REDUCER))


def read_spread(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``read_table`` followed by ``spread``."""
    return spread(read_table(spark, folder, name))


NULL_KEY_BUCKETS = 1024


def spread_null_key(key: Column, *salt: Column, sentinel: str | int = -(1 << 62)) -> Column:
    """``key``, or a never-matching sentinel spread over buckets where it is null.

    A left join on a key that is often null would send all those rows to one
    shuffle partition. Giving them distinct sentinel values (a hash of
    ``salt`` modulo ``NULL_KEY_BUCKETS``, below any real key for numbers and
    prefixed with a NUL character for text) spreads them over the shuffle,
    while the left join still finds no match and keeps each row once.
    """
    bucket = F.pmod(F.xxhash64(*salt), F.lit(NULL_KEY_BUCKETS))
    if isinstance(sentinel, str):
        filler = F.concat(F.lit(sentinel), bucket.cast("string"))
    else:
        filler = F.lit(sentinel) - bucket
    return F.when(key.isNotNull(), key).otherwise(filler)


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder). Only in local mode with neither set, as in tests, a
    private temporary folder is created and registered as the checkpoint
    folder, so later calls agree on it; a cluster session must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="tidewater-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared work folder."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: writes ``df`` to the shared folder and cuts its lineage."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the side is unexpectedly large; beyond the bound the join is left to the
    planner (shuffle join, with adaptive skew handling).
    """
    if max_rows is None:
        max_rows = DEFAULT_BROADCAST_ROWS
    n = df.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(df)
    log.warning("side with more than %d rows is not broadcast", max_rows)
    return df
