"""Bronze to silver: the enrichment job, its compatibility rule and the jobs built on it."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.dimensions import locode_dimension, port_dimension
from tidewater.operators.reports import decode_status, flat_reports
from tidewater.operators.silver import enrich_batch_compat, enrich_reports
from tidewater.operators.snapshots import explode_snapshots, message_columns, publishable
from tidewater.plans.destinations import LOCODE_DIMENSION_SQL
from tidewater.plans.reports import PARSED_VALUES_SQL
from tidewater.plans.status import STATUS_LABELS_VALUES_SQL
from tidewater.schemas import TABLE_SCHEMAS
from tidewater.session import read_table, run_dir, spread, table_path
from tidewater.sources.files import append_silver, read_silver
from tidewater.sources.loads import SOURCE_FILE, load_new_files


def dimensions(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The location and port dimensions built from the folder's lookup lists."""
    locodes = locode_dimension(read_table(spark, folder, "locations"))
    ports = port_dimension(read_table(spark, folder, "ports"))
    return locodes, ports


def build_silver(spark: SparkSession, folder: str, table: str, to_values: Callable[[DataFrame], DataFrame], target: str, writer: str) -> DataFrame:
    """Enriches the reports in ``table`` and adds them to the silver table at ``target``, which is returned.

    ``to_values`` turns rows of the table into report ``value`` texts, with
    their ``source_file``. Files that ``writer`` has loaded before are passed
    over, whatever has changed in the lookup lists since.
    """
    locodes, ports = dimensions(spark, folder)
    enrich = lambda rows: enrich_reports(to_values(spread(rows)), locodes, ports, keep=[SOURCE_FILE])
    load_new_files(spark, table_path(folder, table), TABLE_SCHEMAS[table], enrich, target, writer)
    return read_silver(spark, target)


def bronze_silver_enrich(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Silver from raw bronze: parse, decode status, resolve destination, nearest port per report.

    Written to ``target`` (a fresh folder under the work folder by default);
    a rerun over the same bronze changes nothing there, and one over grown
    bronze adds the rows of its new files.
    """
    return build_silver(spark, folder, "bronze_reports", lambda rows: rows.select("value", SOURCE_FILE), target or run_dir(spark, "silver"), "bronze")


def bronze_silver_enrich_compat(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Silver under the compatibility rule with all of bronze as one batch, appended to ``target``.

    By default ``target`` is a new table under the work folder; an existing
    table given as ``target`` keeps its rows and gains this batch.
    """
    bronze = spread(read_table(spark, folder, "bronze_reports").select("value"))
    locodes, ports = dimensions(spark, folder)
    target = target or run_dir(spark, "silver-compat")
    append_silver(enrich_batch_compat(bronze, locodes, ports), target)
    return read_silver(spark, target)


def fleet_latest_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Where each vessel is now, straight from raw bronze: the latest silver row per vessel.

    The latest report of each vessel is found first, by what the message
    states, and only that is enriched.
    """
    bronze = spread(read_table(spark, folder, "bronze_reports").select("value"))
    locodes, ports = dimensions(spark, folder)
    reports = decode_status(flat_reports(bronze, keep=["value"], require_imo=True))
    stated = ["timeStamp", "vesselName", "latitude", "longitude", "course", "speed", "navigationalStatus", "ETA"]
    latest = reports.groupBy("imo").agg(F.max(F.struct(*stated, "destinationFromAIS", "value")).alias("latest"))
    return enrich_reports(latest.select("latest.value"), locodes, ports)


def snapshot_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed vessel messages (text key and value) of every successful API response."""
    return messages_of(spread(read_table(spark, folder, "api_snapshots")))


def messages_of(snapshots: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Keyed messages of the successful responses among ``snapshots``."""
    return message_columns(publishable(explode_snapshots(snapshots.where(F.col("http_status") == 200), keep)), keep)


def snapshot_silver_backfill(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Silver straight from landed API responses, as if every published message had passed through bronze."""
    return build_silver(spark, folder, "api_snapshots", lambda rows: messages_of(rows, [SOURCE_FILE]).select("value", SOURCE_FILE), target or run_dir(spark, "silver-backfill"), "backfill")


# DuckDB statement of the documented enrichment of a ``raw_values`` relation:
# labels, destination lookup and the nearest port (codes 1 and 5 only) by a
# brute-force cross join.
ENRICH_VALUES_SQL = f"""
{PARSED_VALUES_SQL},
labels(code, label) AS (VALUES {STATUS_LABELS_VALUES_SQL}),
dim AS ({LOCODE_DIMENSION_SQL}),
rep AS (
  SELECT p.*, l.label,
         CASE WHEN strpos(destinationFromAIS, ' > ') > 0
              THEN substr(destinationFromAIS, 1, strpos(destinationFromAIS, ' > ') - 1)
              ELSE destinationFromAIS END AS first_leg
  FROM parsed p LEFT JOIN labels l ON l.code = p.navigationalStatus
),
tok AS (
  SELECT *, string_split(first_leg, ' ')[1] AS country_token,
         CASE WHEN len(string_split(first_leg, ' ')) >= 2 THEN string_split(first_leg, ' ')[2] END AS locode_token
  FROM rep
),
coded AS (
  SELECT *,
    CASE WHEN locode_token IS NULL AND length(country_token) = 5 THEN substr(country_token, 1, 2)
         ELSE country_token END AS d_country,
    CASE WHEN locode_token IS NULL AND length(country_token) = 5 THEN substr(country_token, 3, 3)
         ELSE locode_token END AS d_locode
  FROM tok
),
resolved AS (
  SELECT c.*, d.destination_name FROM coded c
  LEFT JOIN dim d ON d.country = c.d_country AND d.locode = c.d_locode
),
port_rows AS (SELECT LATITUDE AS port_latitude, LONGITUDE AS port_longitude, CITY AS city,
                     COUNTRY AS current_country FROM ports),
box AS (
  SELECT r._rid, r.imo, r.latitude, r.longitude, r.navigationalStatus, p.*
  FROM resolved r JOIN port_rows p
  ON abs(r.latitude - p.port_latitude) < 1 AND abs(r.longitude - p.port_longitude) < 1
),
pairs AS (
  SELECT *, 6371 * 2 * atan2(sqrt(a), sqrt(1 - a)) AS distance_km
  FROM (SELECT *, pow(sin(radians(port_latitude - latitude) / 2), 2)
                  + cos(radians(latitude)) * cos(radians(port_latitude))
                  * pow(sin(radians(port_longitude - longitude) / 2), 2) AS a
        FROM box)
),
nearest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY _rid ORDER BY round(distance_km, 6), port_latitude, port_longitude,
                                 city NULLS FIRST, current_country NULLS FIRST) AS _rank
    FROM pairs WHERE navigationalStatus IN (1, 5))
  WHERE _rank = 1
),
silver AS (
  SELECT r.imo, r.vesselName, r.latitude, r.longitude, r.course, r.speed, r.label AS navigationalStatus,
         r.timeStamp, r.ETA, r.destination_name AS destination,
         CASE WHEN n._rid IS NOT NULL THEN concat_ws(' - ', n.city, n.current_country) END AS current_port
  FROM resolved r LEFT JOIN nearest n ON n._rid = r._rid
  WHERE r.imo IS NOT NULL
)"""

BRONZE_SILVER_ENRICH_SQL = f"""
WITH raw_values AS (SELECT key, value FROM bronze_reports),
{ENRICH_VALUES_SQL}
SELECT * FROM silver
"""

# Latest row per vessel: greatest time text, then the other columns, nulls last.
LATEST_ORDER_SQL = """timeStamp DESC NULLS LAST, vesselName DESC NULLS LAST, latitude DESC NULLS LAST,
  longitude DESC NULLS LAST, course DESC NULLS LAST, speed DESC NULLS LAST, navigationalStatus DESC NULLS LAST,
  ETA DESC NULLS LAST, destination DESC NULLS LAST, current_port DESC NULLS LAST"""

FLEET_LATEST_ENRICHED_SQL = f"""
WITH raw_values AS (SELECT key, value FROM bronze_reports),
{ENRICH_VALUES_SQL}
SELECT imo, vesselName, latitude, longitude, course, speed, navigationalStatus, timeStamp, ETA, destination,
       current_port
FROM (SELECT *, row_number() OVER (PARTITION BY imo ORDER BY {LATEST_ORDER_SQL}) AS _rank FROM silver)
WHERE _rank = 1
"""

BRONZE_SILVER_ENRICH_COMPAT_SQL = f"""
WITH raw_values AS (SELECT key, value FROM bronze_reports),
{ENRICH_VALUES_SQL},
all_box AS (
  SELECT r.*, p.port_latitude, p.port_longitude, p.city, p.current_country
  FROM resolved r JOIN port_rows p
  ON abs(r.latitude - p.port_latitude) < 1 AND abs(r.longitude - p.port_longitude) < 1
),
all_pairs AS (
  SELECT *, 6371 * 2 * atan2(sqrt(a), sqrt(1 - a)) AS distance_km
  FROM (SELECT *, pow(sin(radians(port_latitude - latitude) / 2), 2)
                  + cos(radians(latitude)) * cos(radians(port_latitude))
                  * pow(sin(radians(port_longitude - longitude) / 2), 2) AS a
        FROM all_box)
),
best AS (
  SELECT *, row_number() OVER (
      PARTITION BY imo ORDER BY round(distance_km, 6), vesselName NULLS FIRST, latitude, longitude,
      course NULLS FIRST, speed NULLS FIRST, label NULLS FIRST, timeStamp NULLS FIRST, ETA NULLS FIRST,
      destination_name NULLS FIRST, port_latitude, port_longitude, city NULLS FIRST, current_country NULLS FIRST,
      distance_km) AS _rank
  FROM all_pairs
)
SELECT imo, vesselName, latitude, longitude, course, speed, label AS navigationalStatus, timeStamp, ETA,
       destination_name AS destination,
       CASE WHEN label IS DISTINCT FROM 'Under way using engine'
            THEN concat_ws(' - ', city, current_country) END AS current_port
FROM best WHERE _rank = 1
"""

# DuckDB statement of the publishable vessel objects of successful responses.
PUBLISHABLE_ELEMENTS_SQL = """
elements AS (
  SELECT snapshot_id, e.element_index - 1 AS element_index, CAST(e.element AS VARCHAR) AS element
  FROM api_snapshots,
       LATERAL (SELECT unnest(json_extract(body, '$[*]')) AS element,
                       generate_subscripts(json_extract(body, '$[*]'), 1) AS element_index) e
  WHERE json_valid(body) AND json_type(body) = 'ARRAY'
),
typed AS (
  SELECT *, json_type(element) AS element_type, json_type(element, '$.imo') AS imo_type,
         json_extract_string(element, '$.imo') AS imo_text
  FROM elements
),
publishable AS (
  SELECT * FROM typed
  WHERE element_type = 'OBJECT' AND imo_type IS NOT NULL AND imo_type <> 'NULL'
    AND NOT (imo_type = 'VARCHAR' AND imo_text = '')
    AND NOT (imo_type = 'BOOLEAN' AND imo_text = 'false')
    AND NOT (imo_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(imo_text AS DOUBLE) = 0)
)"""

SNAPSHOT_SILVER_BACKFILL_SQL = f"""
WITH {PUBLISHABLE_ELEMENTS_SQL.replace("WHERE json_valid(body)", "WHERE http_status = 200 AND json_valid(body)")},
raw_values AS (SELECT imo_text AS key, element AS value FROM publishable),
{ENRICH_VALUES_SQL}
SELECT * FROM silver
"""
