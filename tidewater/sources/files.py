"""Readers and writers for the pipeline's files and tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.export import JSON_KEEP_NULLS, without_nan
from tidewater.schemas import LOCATION_SCHEMA, PORT_SCHEMA, SILVER_SCHEMA
from tidewater.session import reducers


def read_locode_csv(spark: SparkSession, path: str) -> DataFrame:
    """Location code list from CSV with a header; every column stays text.

    Quotes are escaped by doubling, so a name such as ``A "B", C`` comes back
    whole; codes such as 'NA' or '001' are never retyped; empty fields read
    as null.
    """
    return (
        spark.read.schema(LOCATION_SCHEMA)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def write_locode_csv(locations: DataFrame, path: str) -> None:
    """Location list as CSV with a header, fields quoted when needed, quotes doubled."""
    (
        locations.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_ports_json(spark: SparkSession, path: str) -> DataFrame:
    """Port list from a multi-line JSON document (an array of objects), fixed schema."""
    return spark.read.schema(PORT_SCHEMA).option("multiLine", True).json(path)


def read_silver(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType = SILVER_SCHEMA) -> DataFrame:
    """The whole silver history, whoever wrote it, with its fixed column types."""
    return spark.read.format(fmt).schema(schema).option("recursiveFileLookup", True).load(path)


def silver_batch(path: str, writer: str, batch: str | int) -> str:
    """Folder of one writer's batch in the silver table at ``path``.

    Batch jobs, backfills and streams each write folders of their own, so none
    can hide or replace another's rows, and ``read_silver`` sees them all.
    """
    return f"{path.rstrip('/')}/writer={writer}/batch={batch}"


def append_silver(df: DataFrame, path: str, fmt: str = "parquet", writer: str = "append") -> None:
    """Appends one batch to the silver table; earlier batches are never touched."""
    if fmt == "parquet":
        df.write.mode("errorifexists").parquet(silver_batch(path, writer, uuid.uuid4().hex))
    else:
        df.write.format(fmt).mode("append").save(path)


def read_latest_batch(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """The rows of the highest ``batch_id=N`` folder under ``path``, without the batch column."""
    batches = spark.read.format(fmt).schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))
    table = batches.load(path)
    newest = table.select(F.max("batch_id")).first()[0]
    return table.where(F.col("batch_id") == F.lit(newest)).drop("batch_id")


def write_json_records(df: DataFrame, path: str) -> None:
    """JSON lines, one object per row, null and NaN fields written as JSON null."""
    without_nan(df).write.mode("errorifexists").options(**JSON_KEEP_NULLS).json(path)


def read_json_records(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_messages(messages: DataFrame, target: str, topic: str, fmt: str = "parquet",
                   options: dict[str, str] | None = None, partitions: int | None = None) -> None:
    """Publishes keyed messages (``key``, ``value`` as bytes) to one topic.

    With ``fmt='kafka'`` the rows go to the named topic (``target`` is then the
    bootstrap servers). They are partitioned by key and sorted by snapshot, so
    one writer task sends all messages of a vessel, in order. Otherwise
    ``target`` is a folder holding the messages with their place in the
    snapshots, with files in snapshot order. ``partitions`` (the input's split count, when
    known) raises the number of writer tasks for large inputs.
    """
    parts = reducers(messages.sparkSession, partitions)
    dealt = messages.repartition(parts, "key") if fmt == "kafka" else messages.repartitionByRange(parts, "snapshot_id")
    ordered = dealt.sortWithinPartitions("snapshot_id", "element_index")
    options = dict(options or {})
    if fmt == "kafka":
        ordered.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", target).option("topic", topic).options(
            **options
        ).save()
    else:
        out = ordered.select("snapshot_id", "element_index", "key", "value", F.lit(topic).alias("topic"))
        out.write.format(fmt).mode("errorifexists").options(**options).save(
            target
        )


def read_messages(spark: SparkSession, source: str, topic: str, fmt: str = "parquet",
                  options: dict[str, str] | None = None) -> DataFrame:
    """Reads back what ``write_messages`` published, as ``key``, ``value`` bytes."""
    options = dict(options or {})
    if fmt == "kafka":
        df = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", source)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .options(**options)
            .load()
        )
        return df.select("key", "value")
    return spark.read.format(fmt).options(**options).load(source).where(F.col("topic") == topic).select("key", "value")
