"""Display fields of the vessel card: heading, missing values and measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import display
from tidewater.session import read_table


def heading_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct course with the marker heading drawn for it (0 for a missing course)."""
    courses = read_table(spark, folder, "position_history").select("course").distinct()
    return courses.select("course", display.heading(F.col("course")).alias("heading"))


def missing_as_na(spark: SparkSession, folder: str) -> DataFrame:
    """Time, ETA, port and destination as the vessel card shows them, 'N/A' when missing or empty."""
    history = read_table(spark, folder, "position_history")
    return history.select(
        "imo",
        display.missing_as_na(F.col("timeStamp")).alias("time_text"),
        display.missing_as_na(F.col("ETA")).alias("eta_text"),
        display.missing_as_na(F.col("current_port")).alias("port_text"),
        display.missing_as_na(F.col("destination")).alias("destination_text"),
    )


def measure_format(spark: SparkSession, folder: str) -> DataFrame:
    """Speed, course and coordinates as the vessel card shows them."""
    history = read_table(spark, folder, "position_history")
    return history.select(
        "imo",
        display.speed_text(F.col("speed")).alias("speed_text"),
        display.course_text(F.col("course")).alias("course_text"),
        display.coordinate_text(F.col("latitude")).alias("latitude_text"),
        display.coordinate_text(F.col("longitude")).alias("longitude_text"),
    )


HEADING_FILL_SQL = """
SELECT course, CASE WHEN course IS NULL OR isnan(course) THEN 0.0 ELSE course END AS heading
FROM (SELECT DISTINCT course FROM position_history)
"""

MISSING_AS_NA_SQL = """
SELECT imo,
       CASE WHEN timeStamp IS NULL OR timeStamp = '' THEN 'N/A' ELSE timeStamp END AS time_text,
       CASE WHEN ETA IS NULL OR ETA = '' THEN 'N/A' ELSE ETA END AS eta_text,
       CASE WHEN current_port IS NULL OR current_port = '' THEN 'N/A' ELSE current_port END AS port_text,
       CASE WHEN destination IS NULL OR destination = '' THEN 'N/A' ELSE destination END AS destination_text
FROM position_history
"""

MEASURE_FORMAT_SQL = """
SELECT imo,
       CASE WHEN speed IS NULL OR isnan(speed) THEN 'N/A'
            ELSE regexp_replace(CAST(speed AS VARCHAR), '\\.0$', '') || ' kts' END AS speed_text,
       CASE WHEN course IS NULL OR isnan(course) THEN 'N/A'
            ELSE regexp_replace(CAST(course AS VARCHAR), '\\.0$', '') || '°' END AS course_text,
       CASE WHEN latitude IS NULL OR isnan(latitude) THEN 'N/A' ELSE printf('%.6f', latitude) END AS latitude_text,
       CASE WHEN longitude IS NULL OR isnan(longitude) THEN 'N/A' ELSE printf('%.6f', longitude) END AS longitude_text
FROM position_history
"""
