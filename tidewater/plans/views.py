"""Fleet views over the silver history: latest positions, trails, list order and search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.instants import event_time, utc_date
from tidewater.operators import board, calls, trail
from tidewater.operators.latest import latest_per_vessel as latest_rows
from tidewater.operators.ordering import number_rows
from tidewater.plans.silver import LATEST_ORDER_SQL
from tidewater.session import read_table, scan_partitions

# Example parameters: a busy vessel, a search text and a spot visited twice.
BUSY_VESSEL = 9314575
SEARCH_TEXT = "star"
SPOT_LATITUDE = -39.048748
SPOT_LONGITUDE = -123.827815


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "position_history")


def latest_per_vessel(spark: SparkSession, folder: str) -> DataFrame:
    """Each vessel's latest report by time text, as the map view decides it."""
    return latest_rows(_history(spark, folder))


def latest_per_vessel_by_instant(spark: SparkSession, folder: str) -> DataFrame:
    """Each vessel's latest report by the instant its time text names."""
    return latest_rows(_history(spark, folder), by="instant")


def distinct_vessels(spark: SparkSession, folder: str) -> DataFrame:
    """The set of vessel numbers present in the history."""
    return _history(spark, folder).select("imo").distinct()


def vessel_history(spark: SparkSession, folder: str, imo: int | None = BUSY_VESSEL) -> DataFrame:
    """All stored reports of one vessel; the filter reaches the Parquet scan."""
    history = _history(spark, folder)
    if imo is None:
        return history.limit(0)
    return history.where(F.col("imo") == F.lit(imo))


def exclude_position(spark: SparkSession, folder: str, lat0: float = SPOT_LATITUDE,
                     lon0: float = SPOT_LONGITUDE, eps: float = trail.SAME_SPOT_DEGREES) -> DataFrame:
    """History reports that are not within a tiny tolerance of a given spot."""
    kept = trail.exclude_position(_history(spark, folder), lat0, lon0, eps)
    return kept.select("imo", "vesselName", "latitude", "longitude", "timeStamp")


def trail_points(spark: SparkSession, folder: str) -> DataFrame:
    """For the whole fleet, history points that are not at each vessel's current position."""
    points = trail.trail_points(_history(spark, folder))
    return points.select("imo", "vesselName", "latitude", "longitude", "navigationalStatus", "timeStamp")


def trail_point_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Points per vessel and in total, with how many remain as trail points."""
    return trail.trail_point_counts(_history(spark, folder))


def history_newest_first(spark: SparkSession, folder: str) -> DataFrame:
    """The whole history numbered newest first by time text, rows without a time last.

    Rows with equal text are ordered by their other columns, so only
    identical rows remain tied and the numbering is the same on every run.
    """
    cols = ["imo", "vesselName", "latitude", "longitude"]
    history = _history(spark, folder).select(*cols, "timeStamp")
    ties = [F.col(c).asc_nulls_first() for c in cols]
    numbered = number_rows(history, [F.col("timeStamp").desc_nulls_last(), *ties],
                           partitions=scan_partitions(history))
    return numbered.select("position", "imo", "vesselName", "latitude", "longitude", "timeStamp")


def trail_newest_first(spark: SparkSession, folder: str) -> DataFrame:
    """Each vessel's reports numbered newest first by instant."""
    history = _history(spark, folder).where(F.col("imo").isNotNull())
    numbered = trail.newest_first(history.select("imo", "timeStamp", "latitude", "longitude"),
                                  tie_break=["timeStamp", "latitude", "longitude"],
                                  partitions=scan_partitions(history))
    return numbered.select("imo", "point_index", "timeStamp", "event_time", "latitude", "longitude")


def vessel_trail(spark: SparkSession, folder: str, imo: int | None = None) -> DataFrame:
    """Trail points of every vessel (or of one), newest first."""
    history = _history(spark, folder)
    points = trail.vessel_trail(history, imo, partitions=scan_partitions(history) if imo is None else None)
    return points.select("imo", "point_index", "latitude", "longitude", "timeStamp", "navigationalStatus",
                         "speed", "course")


def vessels_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """The vessel list in locale-aware name order, with each vessel's place."""
    ordered = board.vessels_by_name(latest_rows(_history(spark, folder)))
    return ordered.select("imo", "vesselName", "list_position")


def vessel_name_search(spark: SparkSession, folder: str, text: str = SEARCH_TEXT) -> DataFrame:
    """Vessels whose latest name contains the search text, ignoring case."""
    return board.name_search(latest_rows(_history(spark, folder)), text).select("imo", "vesselName")


def fleet_board(spark: SparkSession, folder: str, search: str = "") -> DataFrame:
    """The fleet list: each vessel's latest report with display fields, filtered by name, in list order."""
    return board.fleet_board(_history(spark, folder), search)


def vessel_speed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per vessel and UTC day, report counts and speed statistics, to spot stale feeds."""
    history = _history(spark, folder).select("imo", "speed", event_time(F.col("timeStamp")).alias("event_time"))
    speed = F.nullif(F.col("speed"), F.lit(float("nan")))
    return history.groupBy("imo", utc_date(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("event_time").alias("report_times"),
        F.max("event_time").alias("last_report"),
        F.count(speed).alias("speed_reports"),
        F.min(speed).alias("min_speed"),
        F.avg(speed).alias("avg_speed"),
        F.median(speed).alias("median_speed"),
        F.max(speed).alias("max_speed"),
    )


def port_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Each vessel's visits to ports: runs of consecutive reports at one current port, with arrival and departure."""
    history = _history(spark, folder)
    return calls.port_calls(history, partitions=scan_partitions(history))


LATEST_PER_VESSEL_SQL = f"""
SELECT imo, vesselName, latitude, longitude, course, speed, navigationalStatus, timeStamp, ETA, destination,
       current_port
FROM (SELECT *, row_number() OVER (PARTITION BY imo ORDER BY {LATEST_ORDER_SQL}) AS _rank
      FROM position_history)
WHERE _rank = 1
"""

# DuckDB statement of the report instant, as ``tidewater.functions.instants``.
EVENT_TIME_SQL = r"""CASE WHEN regexp_full_match(timeStamp,
     '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
  THEN CAST(TRY_CAST(CASE WHEN regexp_matches(timeStamp, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN timeStamp
                          ELSE timeStamp || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END"""

LATEST_PER_VESSEL_BY_INSTANT_SQL = f"""
SELECT imo, vesselName, latitude, longitude, course, speed, navigationalStatus, timeStamp, event_time, ETA,
       destination, current_port
FROM (SELECT *, row_number() OVER (PARTITION BY imo ORDER BY event_time DESC NULLS LAST,
                                   {LATEST_ORDER_SQL}) AS _rank
      FROM (SELECT *, {EVENT_TIME_SQL} AS event_time FROM position_history))
WHERE _rank = 1
"""

DISTINCT_VESSELS_SQL = "SELECT DISTINCT imo FROM position_history"

VESSEL_HISTORY_SQL = f"SELECT * FROM position_history WHERE imo = {BUSY_VESSEL}"

EXCLUDE_POSITION_SQL = f"""
SELECT imo, vesselName, latitude, longitude, timeStamp FROM position_history
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND NOT (abs(latitude - ({SPOT_LATITUDE})) < 0.00001 AND abs(longitude - ({SPOT_LONGITUDE})) < 0.00001)
"""

CURRENT_POSITIONS_SQL = f"""
latest AS ({LATEST_PER_VESSEL_SQL}),
cur AS (SELECT imo, latitude AS cur_lat, longitude AS cur_lon FROM latest WHERE imo IS NOT NULL),
flagged AS (
  SELECT h.*, h.imo IS NOT NULL AND h.latitude IS NOT NULL AND h.longitude IS NOT NULL
         AND NOT coalesce(c.cur_lat IS NOT NULL AND c.cur_lon IS NOT NULL
                          AND abs(h.latitude - c.cur_lat) < 0.00001 AND abs(h.longitude - c.cur_lon) < 0.00001,
                          false) AS kept
  FROM position_history h LEFT JOIN cur c ON c.imo = h.imo
)"""

TRAIL_POINTS_SQL = f"""
WITH {CURRENT_POSITIONS_SQL}
SELECT imo, vesselName, latitude, longitude, navigationalStatus, timeStamp FROM flagged WHERE kept
"""

TRAIL_POINT_COUNTS_SQL = f"""
WITH {CURRENT_POSITIONS_SQL}
SELECT false AS is_total, imo, count(*) AS points, sum(CAST(kept AS BIGINT)) AS trail_points
FROM flagged GROUP BY imo
UNION ALL
SELECT true, NULL, count(*), coalesce(sum(CAST(kept AS BIGINT)), 0) FROM flagged
"""

VESSEL_NAME_SEARCH_SQL = f"""
WITH latest AS ({LATEST_PER_VESSEL_SQL})
SELECT imo, vesselName FROM latest
WHERE contains(lower(coalesce(vesselName, '')), lower('{SEARCH_TEXT}'))
"""

# Port calls by gaps and islands over each vessel's reports in time order.
PORT_CALLS_SQL = f"""
WITH r AS (
  SELECT * FROM (SELECT imo, timeStamp, current_port, {EVENT_TIME_SQL} AS event_time FROM position_history)
  WHERE imo IS NOT NULL AND event_time IS NOT NULL
),
n AS (
  SELECT *, row_number() OVER (PARTITION BY imo ORDER BY event_time NULLS LAST, timeStamp NULLS LAST,
                               current_port IS NULL, coalesce(current_port, '')) AS vp
  FROM r
),
m AS (
  SELECT *, vp - row_number() OVER (PARTITION BY imo, coalesce(current_port, ''), current_port IS NULL
                                    ORDER BY vp) AS run
  FROM n
)
SELECT imo, current_port,
       arg_min(timeStamp, vp) FILTER (WHERE timeStamp IS NOT NULL) AS arrival_text,
       arg_max(timeStamp, vp) FILTER (WHERE timeStamp IS NOT NULL) AS departure_text,
       arg_min(event_time, vp) FILTER (WHERE event_time IS NOT NULL) AS arrival_time,
       arg_max(event_time, vp) FILTER (WHERE event_time IS NOT NULL) AS departure_time,
       count(*) AS reports, min(vp) AS first_report_index
FROM m WHERE current_port IS NOT NULL
GROUP BY imo, current_port, run
"""

VESSEL_SPEED_PROFILE_SQL = f"""
WITH r AS (
  SELECT imo, CASE WHEN isnan(speed) THEN NULL ELSE speed END AS speed, {EVENT_TIME_SQL} AS event_time FROM position_history
)
SELECT imo, CAST(event_time AS DATE) AS day, count(*) AS reports, count(DISTINCT event_time) AS report_times,
       max(event_time) AS last_report, count(speed) AS speed_reports, min(speed) AS min_speed, avg(speed) AS avg_speed,
       median(speed) AS median_speed, max(speed) AS max_speed
FROM r GROUP BY ALL
"""

# List order: lower-cased latest name in the Unicode root collation ('en' in DuckDB), then imo.
VESSELS_BY_NAME_SQL = f"""
WITH latest AS ({LATEST_PER_VESSEL_SQL})
SELECT imo, vesselName,
       row_number() OVER (ORDER BY lower(coalesce(vesselName, '')) COLLATE en, imo NULLS LAST) AS list_position
FROM latest
"""

FLEET_BOARD_SQL = f"""
WITH latest AS ({LATEST_PER_VESSEL_SQL})
SELECT imo, vesselName,
       CASE WHEN contains(navigationalStatus, 'Under way') THEN '#059669'
            WHEN navigationalStatus = 'At anchor' THEN '#eab308'
            WHEN navigationalStatus = 'Moored' THEN '#ea580c'
            WHEN navigationalStatus = 'Not under command' THEN '#7c3aed'
            ELSE '#4b5563' END AS color,
       CASE WHEN navigationalStatus IS NULL OR navigationalStatus = '' THEN 'N/A'
            ELSE navigationalStatus END AS status_label,
       CASE WHEN contains(navigationalStatus, 'Under way') THEN 'under_way'
            WHEN navigationalStatus = 'At anchor' THEN 'at_anchor'
            WHEN navigationalStatus = 'Moored' THEN 'moored'
            ELSE 'other' END AS status_group,
       CASE WHEN course IS NULL OR isnan(course) THEN 0.0 ELSE course END AS heading,
       CASE WHEN timeStamp IS NULL OR timeStamp = '' THEN 'N/A' ELSE timeStamp END AS time_text,
       CASE WHEN ETA IS NULL OR ETA = '' THEN 'N/A' ELSE ETA END AS eta_text,
       CASE WHEN current_port IS NULL OR current_port = '' THEN 'N/A' ELSE current_port END AS port_text,
       CASE WHEN destination IS NULL OR destination = '' THEN 'N/A' ELSE destination END AS destination_text,
       CASE WHEN speed IS NULL OR isnan(speed) THEN 'N/A'
            ELSE regexp_replace(CAST(speed AS VARCHAR), '\\.0$', '') || ' kts' END AS speed_text,
       CASE WHEN course IS NULL OR isnan(course) THEN 'N/A'
            ELSE regexp_replace(CAST(course AS VARCHAR), '\\.0$', '') || '°' END AS course_text,
       CASE WHEN latitude IS NULL OR isnan(latitude) THEN 'N/A' ELSE printf('%.6f', latitude) END AS latitude_text,
       CASE WHEN longitude IS NULL OR isnan(longitude) THEN 'N/A' ELSE printf('%.6f', longitude) END AS longitude_text,
       row_number() OVER (ORDER BY lower(coalesce(vesselName, '')) COLLATE en, imo NULLS LAST) AS list_position
FROM latest
"""

HISTORY_NEWEST_FIRST_SQL = """
SELECT row_number() OVER (ORDER BY timeStamp DESC NULLS LAST, imo ASC NULLS FIRST, vesselName ASC NULLS FIRST,
                          latitude ASC NULLS FIRST, longitude ASC NULLS FIRST) AS position,
       imo, vesselName, latitude, longitude, timeStamp
FROM position_history
"""

TRAIL_NEWEST_FIRST_SQL = f"""
SELECT imo, row_number() OVER (PARTITION BY imo ORDER BY event_time DESC NULLS LAST, timeStamp ASC NULLS FIRST,
                               latitude ASC NULLS FIRST, longitude ASC NULLS FIRST) AS point_index,
       timeStamp, event_time, latitude, longitude
FROM (SELECT imo, timeStamp, latitude, longitude, {EVENT_TIME_SQL} AS event_time
      FROM position_history WHERE imo IS NOT NULL)
"""

VESSEL_TRAIL_SQL = f"""
WITH {CURRENT_POSITIONS_SQL},
points AS (
  SELECT imo, timeStamp, latitude, longitude, navigationalStatus, speed, course, {EVENT_TIME_SQL} AS event_time
  FROM flagged WHERE kept
)
SELECT imo, row_number() OVER (PARTITION BY imo ORDER BY event_time DESC NULLS LAST, timeStamp ASC NULLS FIRST,
                               latitude ASC NULLS FIRST, longitude ASC NULLS FIRST,
                               navigationalStatus ASC NULLS FIRST, speed ASC NULLS FIRST,
                               course ASC NULLS FIRST) AS point_index,
       latitude, longitude, timeStamp, navigationalStatus, speed, course
FROM points
"""
