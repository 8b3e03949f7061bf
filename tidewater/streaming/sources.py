"""Streaming sources: the message topic and append-only tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewater.schemas import BRONZE_SCHEMA, MESSAGE_SCHEMA


def table_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                 options: dict[str, str] | None = None) -> DataFrame:
    """An append-only table read as a stream: its existing files first, then new ones.

    ``path`` is a folder of files. A single file is read through its
    folder with a file-name filter, since a file stream watches folders.
    """
    reader = spark.readStream.format(fmt).schema(schema).options(**(options or {}))
    if is_single_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).load(os.path.dirname(path))
    return reader.load(path)


def is_single_file(spark: SparkSession, path: str) -> bool:
    """True if ``path`` names one file rather than a folder of files, in any store that Spark reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isFile()


def message_stream(spark: SparkSession, source: str, topic: str | None = None, fmt: str = "parquet",
                   options: dict[str, str] | None = None) -> DataFrame:
    """Records of the message topic from the earliest offset.

    With ``fmt='kafka'``, ``source`` is the bootstrap servers and ``topic`` is
    subscribed from its earliest offsets; otherwise ``source`` is a folder of
    topic records (``key, value, topic, partition, offset, timestamp,
    timestampType``) consumed file by file.
    """
    if fmt == "kafka":
        return (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .options(**(options or {}))
            .load()
        )
    return table_stream(spark, source, MESSAGE_SCHEMA, fmt, options)


def bronze_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                  options: dict[str, str] | None = None) -> DataFrame:
    """The bronze table as a stream with its fixed schema."""
    return table_stream(spark, path, BRONZE_SCHEMA, fmt, options)
