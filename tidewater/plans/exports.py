"""Silver reads and the JSON record sets the map view ships."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.status import status_color
from tidewater.operators.export import json_records
from tidewater.operators.latest import latest_per_vessel
from tidewater.operators.ordering import number_rows
from tidewater.plans.status import STATUS_COLOR_CASE_SQL
from tidewater.plans.views import LATEST_PER_VESSEL_SQL
from tidewater.schemas import SILVER_COLUMNS, SILVER_SCHEMA
from tidewater.session import run_dir, scan_partitions, table_path
from tidewater.sources.files import read_json_records, read_silver, write_json_records

DASHBOARD_SCHEMA = T.StructType(
    [T.StructField("set", T.StringType()), T.StructField("position", T.LongType()), *SILVER_SCHEMA.fields,
     T.StructField("color", T.StringType())]
)


def silver_snapshot_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The whole silver history (the folder's position_history table) as one batch."""
    return read_silver(spark, table_path(folder, "position_history"))


def records_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows as JSON lines in a folder, nulls kept; returns the written records."""
    silver = read_silver(spark, table_path(folder, "position_history"))
    target = run_dir(spark, "records")
    json_records(silver).write.mode("errorifexists").text(target)
    return spark.read.text(target).select(F.col("value").alias("record"))


def dashboard_records_export(spark: SparkSession, folder: str) -> DataFrame:
    """The map view's two record sets, written as JSON lines and read back.

    ``history``: every silver row numbered newest first by time text, rows
    with equal text ordered by their other columns;
    ``latest``: the latest row per vessel. Both carry the status colour.
    """
    silver = read_silver(spark, table_path(folder, "position_history"))
    colored = silver.withColumn("color", status_color(F.col("navigationalStatus")))
    ties = [F.col(c).asc_nulls_first() for c in SILVER_COLUMNS if c != "timeStamp"]
    history = number_rows(colored, [F.col("timeStamp").desc_nulls_last(), *ties],
                          partitions=scan_partitions(silver)).select(
        F.lit("history").alias("set"), "position", *SILVER_COLUMNS, "color"
    )
    latest = latest_per_vessel(silver).select(
        F.lit("latest").alias("set"), F.lit(None).cast("long").alias("position"), *SILVER_COLUMNS,
        status_color(F.col("navigationalStatus")).alias("color"),
    )
    target = run_dir(spark, "dashboard")
    write_json_records(history, f"{target}/history")
    write_json_records(latest, f"{target}/latest")
    return read_json_records(spark, f"{target}/history", DASHBOARD_SCHEMA).unionByName(
        read_json_records(spark, f"{target}/latest", DASHBOARD_SCHEMA)
    )


SILVER_SNAPSHOT_SCAN_SQL = "SELECT * FROM position_history"

_COLUMNS_SQL = ", ".join(SILVER_COLUMNS)
_TIES_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in SILVER_COLUMNS if c != "timeStamp")

DASHBOARD_RECORDS_EXPORT_SQL = f"""
WITH latest AS ({LATEST_PER_VESSEL_SQL})
SELECT * REPLACE (CASE WHEN isnan(course) THEN NULL ELSE course END AS course,
                  CASE WHEN isnan(speed) THEN NULL ELSE speed END AS speed)
FROM (
SELECT 'history' AS set, row_number() OVER (ORDER BY timeStamp DESC NULLS LAST, {_TIES_SQL}) AS position,
       {_COLUMNS_SQL}, {STATUS_COLOR_CASE_SQL} AS color
FROM position_history
UNION ALL
SELECT 'latest', NULL, {_COLUMNS_SQL}, {STATUS_COLOR_CASE_SQL} FROM latest
)
"""
