"""Navigational status: labels, port visibility and display classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import status as st
from tidewater.functions.status import (
    STATUS_LABELS,
    badge_label,
    port_shown_compat,
    port_shown_documented,
    status_category,
    status_label,
)
from tidewater.operators.reports import flat_reports
from tidewater.plans.reports import PARSED_BRONZE_SQL
from tidewater.session import read_table, spread


def _status_codes(spark: SparkSession, folder: str) -> DataFrame:
    flat = flat_reports(spread(read_table(spark, folder, "bronze_reports").select("value")))
    return flat.groupBy(F.col("navigationalStatus").alias("status_code")).agg(F.count(F.lit(1)).alias("reports"))


def status_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every status code found in bronze (null as one row) with its label and row count."""
    codes = _status_codes(spark, folder)
    return codes.select("status_code", status_label(F.col("status_code")).alias("label"), "reports")


def current_port_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Per status code in bronze, whether a port is shown under each of the two rules."""
    codes = _status_codes(spark, folder)
    label = status_label(F.col("status_code"))
    return codes.select(
        "status_code",
        label.alias("label"),
        port_shown_compat(label).alias("port_shown_compat"),
        port_shown_documented(F.col("status_code")).alias("port_shown_documented"),
    )


def _history_statuses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "position_history").select("navigationalStatus").distinct()


def status_color(spark: SparkSession, folder: str) -> DataFrame:
    """Each status label found in the history with its marker colour."""
    statuses = _history_statuses(spark, folder)
    return statuses.select("navigationalStatus", st.status_color(F.col("navigationalStatus")).alias("color"))


def status_group(spark: SparkSession, folder: str) -> DataFrame:
    """Each status label found in the history with its badge text and four-way category."""
    statuses = _history_statuses(spark, folder)
    s = F.col("navigationalStatus")
    return statuses.select("navigationalStatus", badge_label(s).alias("status_label"),
                           status_category(s).alias("status_group"))


STATUS_LABELS_VALUES_SQL = ", ".join(f"({code}, '{label}')" for code, label in STATUS_LABELS.items())

STATUS_DECODE_SQL = f"""
WITH {PARSED_BRONZE_SQL},
labels(code, label) AS (VALUES {STATUS_LABELS_VALUES_SQL})
SELECT navigationalStatus AS status_code, l.label, count(*) AS reports
FROM parsed LEFT JOIN labels l ON l.code = parsed.navigationalStatus
GROUP BY 1, 2
"""

CURRENT_PORT_MASK_SQL = f"""
WITH {PARSED_BRONZE_SQL},
labels(code, label) AS (VALUES {STATUS_LABELS_VALUES_SQL})
SELECT DISTINCT navigationalStatus AS status_code, l.label,
       l.label IS DISTINCT FROM 'Under way using engine' AS port_shown_compat,
       coalesce(navigationalStatus IN (1, 5), false) AS port_shown_documented
FROM parsed LEFT JOIN labels l ON l.code = parsed.navigationalStatus
"""

# Marker colour of a status label, first matching rule wins.
STATUS_COLOR_CASE_SQL = """CASE WHEN contains(navigationalStatus, 'Under way') THEN '#059669'
            WHEN navigationalStatus = 'At anchor' THEN '#eab308'
            WHEN navigationalStatus = 'Moored' THEN '#ea580c'
            WHEN navigationalStatus = 'Not under command' THEN '#7c3aed'
            ELSE '#4b5563' END"""

STATUS_COLOR_SQL = f"""
SELECT navigationalStatus, {STATUS_COLOR_CASE_SQL} AS color
FROM (SELECT DISTINCT navigationalStatus FROM position_history)
"""

STATUS_GROUP_SQL = """
SELECT navigationalStatus,
       CASE WHEN navigationalStatus IS NULL OR navigationalStatus = '' THEN 'N/A'
            ELSE navigationalStatus END AS status_label,
       CASE WHEN contains(navigationalStatus, 'Under way') THEN 'under_way'
            WHEN navigationalStatus = 'At anchor' THEN 'at_anchor'
            WHEN navigationalStatus = 'Moored' THEN 'moored'
            ELSE 'other' END AS status_group
FROM (SELECT DISTINCT navigationalStatus FROM position_history)
"""
