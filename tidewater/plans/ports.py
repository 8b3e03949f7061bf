"""Ports: the port dimension, labels, candidate pairs, distances and nearest ports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.display import port_label as label_of
from tidewater.functions.geo import haversine_km as distance
from tidewater.functions.geo import in_box
from tidewater.operators import ports as pm
from tidewater.operators.dimensions import port_dimension as build_port_dimension
from tidewater.operators.port_codes import port_codes as match_port_codes
from tidewater.session import read_table, spread

REPORT_KEYS = ["imo", "latitude", "longitude", "timeStamp"]
NEAREST_COLUMNS = [*REPORT_KEYS, *pm.PORT_FIELDS, "distance_km"]

# Example box centre for the box filter: a busy stretch of the north-east Pacific.
BOX_LATITUDE = 22.0
BOX_LONGITUDE = -132.0


def _history_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The report columns port matching needs, spread over the cores for the distance work."""
    return spread(read_table(spark, folder, "position_history").select(*REPORT_KEYS))


def _ports(spark: SparkSession, folder: str) -> DataFrame:
    return build_port_dimension(read_table(spark, folder, "ports"))


def port_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The port table used for matching, under working names, with a port identity."""
    return _ports(spark, folder)


def port_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct (city, country) of the port list with its display label."""
    ports = read_table(spark, folder, "ports").select("CITY", "COUNTRY").distinct()
    return ports.select("CITY", "COUNTRY", label_of(F.col("CITY"), F.col("COUNTRY")).alias("port_label"))


def bounding_box_filter(spark: SparkSession, folder: str, lat0: float = BOX_LATITUDE,
                        lon0: float = BOX_LONGITUDE, degrees: float = 1.0) -> DataFrame:
    """History rows strictly within ``degrees`` of a point on both axes (no wrap at 180)."""
    history = read_table(spark, folder, "position_history")
    box = in_box(F.col("latitude"), F.col("longitude"), F.lit(lat0), F.lit(lon0), degrees)
    return history.where(box).select("imo", "vesselName", "latitude", "longitude", "navigationalStatus", "timeStamp")


def port_candidates(spark: SparkSession, folder: str, degrees: float = 1.0) -> DataFrame:
    """Every history report and port pair within one degree on both axes."""
    pairs = pm.port_candidates(_history_reports(spark, folder), _ports(spark, folder), degrees)
    return pairs.select(*pm.PAIR_COLUMNS)


def port_candidates_wrap(spark: SparkSession, folder: str, degrees: float = 1.0) -> DataFrame:
    """Candidate pairs when the longitude box wraps across 180 degrees."""
    pairs = pm.port_candidates(_history_reports(spark, folder), _ports(spark, folder), degrees, wrap=True)
    return pairs.select(*pm.PAIR_COLUMNS)


def haversine_km(spark: SparkSession, folder: str) -> DataFrame:
    """Distance of each distinct report and port point pair among the candidates."""
    pairs = pm.port_candidates(_history_reports(spark, folder), _ports(spark, folder))
    points = pairs.select("latitude", "longitude", "port_latitude", "port_longitude").distinct()
    return points.withColumn(
        "distance_km",
        distance(F.col("latitude"), F.col("longitude"), F.col("port_latitude"), F.col("port_longitude")),
    )


def nearest_port(spark: SparkSession, folder: str) -> DataFrame:
    """For every history report, the closest port within the one-degree box (null when none)."""
    matched = pm.nearest_port(_history_reports(spark, folder), _ports(spark, folder))
    return matched.select(*NEAREST_COLUMNS)


def nearest_port_wrap(spark: SparkSession, folder: str) -> DataFrame:
    """Closest port per history report with the box wrapping across longitude 180."""
    matched = pm.nearest_port(_history_reports(spark, folder), _ports(spark, folder), wrap=True)
    return matched.select(*NEAREST_COLUMNS)


def closest_pair_per_vessel(spark: SparkSession, folder: str) -> DataFrame:
    """Per vessel the report and port pair with the least distance, as the compatibility rule ranks a batch."""
    pairs = pm.nearest_port(_history_reports(spark, folder), _ports(spark, folder)).where(F.col("distance_km").isNotNull())
    best = pm.closest_pair_per_group(pairs, "imo", ["latitude", "longitude", "timeStamp"])
    return best.select(*NEAREST_COLUMNS)


def port_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each port's location code: that of the nearest listed place with its name in its country."""
    return match_port_codes(read_table(spark, folder, "ports"), read_table(spark, folder, "locations"))


PORT_LABEL_SQL = """
SELECT CITY, COUNTRY, concat_ws(' - ', CITY, COUNTRY) AS port_label
FROM (SELECT DISTINCT CITY, COUNTRY FROM ports)
"""

BOUNDING_BOX_FILTER_SQL = f"""
SELECT imo, vesselName, latitude, longitude, navigationalStatus, timeStamp
FROM position_history
WHERE abs(latitude - {BOX_LATITUDE}) < 1 AND abs(longitude - ({BOX_LONGITUDE})) < 1
  AND NOT isnan(latitude) AND NOT isnan(longitude)
"""

# DuckDB statement of the candidate pairs as a plain cross join with the box
# test; the longitude test is the plain or the wrapped gap below.
LONGITUDE_TEST_PLAIN = "abs(r.longitude - p.port_longitude) < 1"
LONGITUDE_TEST_WRAP = (
    "least(abs(r.longitude - p.port_longitude), 360 - abs(r.longitude - p.port_longitude)) < 1"
)
PAIRS_SQL = """
reports AS (SELECT row_number() OVER () AS _rid, imo, latitude, longitude, timeStamp FROM position_history),
port_rows AS (SELECT LATITUDE AS port_latitude, LONGITUDE AS port_longitude, CITY AS city,
                     COUNTRY AS current_country FROM ports),
box AS (
  SELECT r.*, p.* FROM reports r JOIN port_rows p
  ON abs(r.latitude - p.port_latitude) < 1 AND LONGITUDE_TEST
),
pairs AS (
  SELECT *, 6371 * 2 * atan2(sqrt(a), sqrt(1 - a)) AS distance_km
  FROM (SELECT *, pow(sin(radians(port_latitude - latitude) / 2), 2)
                  + cos(radians(latitude)) * cos(radians(port_latitude))
                  * pow(sin(radians(port_longitude - longitude) / 2), 2) AS a
        FROM box)
)"""
PAIRS_PLAIN_SQL = PAIRS_SQL.replace("LONGITUDE_TEST", LONGITUDE_TEST_PLAIN)
PAIRS_WRAP_SQL = PAIRS_SQL.replace("LONGITUDE_TEST", LONGITUDE_TEST_WRAP)

PORT_CANDIDATES_SQL = f"""
WITH {PAIRS_PLAIN_SQL}
SELECT imo, latitude, longitude, timeStamp, port_latitude, port_longitude, city, current_country FROM pairs
"""

PORT_CANDIDATES_WRAP_SQL = f"""
WITH {PAIRS_WRAP_SQL}
SELECT imo, latitude, longitude, timeStamp, port_latitude, port_longitude, city, current_country FROM pairs
"""

HAVERSINE_KM_SQL = f"""
WITH {PAIRS_PLAIN_SQL}
SELECT DISTINCT latitude, longitude, port_latitude, port_longitude, distance_km FROM pairs
"""

NEAREST_CHOICE_SQL = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY _rid ORDER BY round(distance_km, 6), port_latitude, port_longitude,
                               city NULLS FIRST, current_country NULLS FIRST) AS _rank
  FROM pairs
)
SELECT r.imo, r.latitude, r.longitude, r.timeStamp, k.port_latitude, k.port_longitude, k.city,
       k.current_country, k.distance_km
FROM reports r LEFT JOIN ranked k ON k._rid = r._rid AND k._rank = 1
"""

NEAREST_PORT_SQL = f"""
WITH {PAIRS_PLAIN_SQL},
{NEAREST_CHOICE_SQL}"""

NEAREST_PORT_WRAP_SQL = f"""
WITH {PAIRS_WRAP_SQL},
{NEAREST_CHOICE_SQL}"""

CLOSEST_PAIR_PER_VESSEL_SQL = f"""
WITH {PAIRS_PLAIN_SQL},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY imo ORDER BY round(distance_km, 6), latitude, longitude,
                               timeStamp NULLS FIRST, port_latitude, port_longitude,
                               city NULLS FIRST, current_country NULLS FIRST, distance_km) AS _rank
  FROM pairs
)
SELECT imo, latitude, longitude, timeStamp, port_latitude, port_longitude, city, current_country, distance_km
FROM ranked WHERE _rank = 1
"""

# Degrees and minutes such as '3220S 11139W' in ``Coordinates`` become a struct of latitude ``a`` and longitude ``b``.
PORT_CODES_SQL = r"""
WITH p AS (
  SELECT DISTINCT LATITUDE AS port_latitude, LONGITUDE AS port_longitude, CITY AS city, COUNTRY AS current_country,
         abs(LATITUDE) <= 90 AND abs(LONGITUDE) <= 180 AS placed
  FROM ports
),
degrees AS (
  SELECT *, CASE WHEN regexp_full_match(Coordinates, '[0-9]{4}[NS] [0-9]{5}[EW]') AND substr(Coordinates, 3, 2) <= '59' AND substr(Coordinates, 10, 2) <= '59'
    THEN {'a': (CAST(substr(Coordinates, 1, 2) AS INT) + CAST(substr(Coordinates, 3, 2) AS INT) / 60) * CASE substr(Coordinates, 5, 1) WHEN 'S' THEN -1 ELSE 1 END,
          'b': (CAST(substr(Coordinates, 7, 3) AS INT) + CAST(substr(Coordinates, 10, 2) AS INT) / 60) * CASE substr(Coordinates, 12, 1) WHEN 'W' THEN -1 ELSE 1 END} END AS spot
  FROM locations
),
pairs AS (
  SELECT p.*, l.Country AS country, l.Location AS locode,
         CASE WHEN placed AND abs(l.spot.a) <= 90 AND abs(l.spot.b) <= 180 THEN
           6371 * 2 * asin(sqrt(pow(sin(radians(l.spot.a - port_latitude) / 2), 2)
             + cos(radians(l.spot.a)) * cos(radians(port_latitude)) * pow(sin(radians(l.spot.b - port_longitude) / 2), 2))) END AS distance_km
  FROM p JOIN locations c ON c.Location IS NULL AND lower(c.Name) = lower('.' || p.current_country)
  JOIN degrees l ON l.Country = c.Country AND l.Location IS NOT NULL
       AND (lower(l.Name) = lower(p.city) OR lower(l.NameWoDiacritics) = lower(p.city))
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY port_latitude, port_longitude, city, current_country
                               ORDER BY round(distance_km, 6) NULLS LAST, country, locode) AS n
  FROM pairs WHERE distance_km <= 50 OR distance_km IS NULL
)
SELECT p.port_latitude, p.port_longitude, p.city, p.current_country, b.country, b.locode, b.distance_km
FROM p LEFT JOIN best b ON n = 1 AND b.port_latitude IS NOT DISTINCT FROM p.port_latitude AND b.port_longitude IS NOT DISTINCT FROM p.port_longitude
  AND b.city IS NOT DISTINCT FROM p.city AND b.current_country IS NOT DISTINCT FROM p.current_country
"""
