"""Loading a growing table into silver, file by file.

A record beside the silver table says which input files each writer has loaded.
A load reads only files that are new or have changed since, and never what
silver holds. Each input file has a folder of its own there, which is replaced
as a whole when the file changes. A load that was cut short is simply run
again: its files aren't on record yet, and go to the same folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.files import silver_batch

SOURCE_FILE = "source_file"
FILE_SCHEMA = "path string, modificationTime timestamp, length long"


def source_files(spark: SparkSession, path: str) -> DataFrame:
    """``(path, modificationTime, length)`` of every file of a table, without reading any."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select("path", "modificationTime", "length")


def file_key(path: Column) -> Column:
    """A name for an input file's folder in silver, from its plain path."""
    return F.md5(F.regexp_replace(path, "^file:/+", "file:/").cast("binary"))


def row_file_key() -> Column:
    """``file_key`` of the file that a row is read from; Spark gives its path percent-encoded."""
    return file_key(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))))


def _record(target: str, writer: str) -> str:
    return f"{target.rstrip('/')}/_loaded/writer={writer}"


def files_to_load(spark: SparkSession, source: str, target: str, writer: str) -> tuple[DataFrame, list[str]]:
    """Files of ``source`` that ``writer`` has not loaded as they are now, and the keys of those it loaded in another state."""
    files = source_files(spark, source)
    try:
        loaded = spark.read.schema(FILE_SCHEMA).parquet(_record(target, writer))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return files, []
    fresh = files.join(loaded, ["path", "modificationTime", "length"], "left_anti")
    changed = fresh.join(loaded.select("path").distinct(), "path", "left_semi").select(file_key(F.col("path")))
    return fresh, [r[0] for r in changed.collect()]


def load_new_files(spark: SparkSession, source: str, schema: T.StructType, to_silver: Callable[[DataFrame], DataFrame],
                   target: str, writer: str) -> None:
    """Adds the silver rows of all new and changed files of the table at ``source`` to the silver table at ``target``.

    ``to_silver`` gets their rows and passes the column ``source_file`` on.
    File names are listed by the driver, as for any scan. Rows of files that
    are gone stay.
    """
    fresh, changed = files_to_load(spark, source, target, writer)
    listed = fresh.toArrow()
    paths = listed.column("path").to_pylist()
    if not paths:
        return
    rows = to_silver(spark.read.schema(schema).parquet(*paths).withColumn(SOURCE_FILE, row_file_key()))
    for key in changed:
        # A changed file may have no rows for silver any more, which the write below would not notice.
        rows.drop(SOURCE_FILE).limit(0).write.mode("overwrite").parquet(silver_batch(target, writer, key))
    own = silver_batch(target, writer, "").rpartition("/")[0]
    by_file = rows.withColumnRenamed(SOURCE_FILE, "batch").write.partitionBy("batch")
    by_file.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(own)
    spark.createDataFrame(listed).coalesce(1).write.mode("append").parquet(_record(target, writer))
