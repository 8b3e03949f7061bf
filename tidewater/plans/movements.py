"""Movements over the silver history: voyages, arrivals, silences, encounters and traffic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import areas as sea_areas
from tidewater.operators import harbours, movements, plausible, simplify
from tidewater.plans.views import EVENT_TIME_SQL
from tidewater.session import read_table

# Example areas: corners (latitude, longitude) of an outer ring, then of its holes. Longitude 220 is -140.
AREAS = {
    "east": [[(-50, 140), (60, 150), (5, 220)]],
    "west": [[(-55, -70), (65, -60), (55, 10), (-45, 20)], [(-20, -45), (25, -44), (5, 5)]],
}


def port_voyages(spark: SparkSession, folder: str) -> DataFrame:
    """Each vessel's voyages from port to port, with departure, arrival and distance sailed."""
    return movements.port_voyages(read_table(spark, folder, "position_history"))


def eta_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How far each stated arrival time was from the vessel's actual arrival at the stated destination."""
    return movements.eta_accuracy(read_table(spark, folder, "position_history"))


def reporting_gaps(spark: SparkSession, folder: str, hours: float = 24) -> DataFrame:
    """Stretches in which a vessel went silent, how far it moved meanwhile, and which are silent still."""
    return movements.reporting_gaps(read_table(spark, folder, "position_history"), hours)


def vessel_encounters(spark: SparkSession, folder: str, km: float = 2, minutes: float = 60) -> DataFrame:
    """Which vessels came close to each other, when and how close."""
    return movements.vessel_encounters(read_table(spark, folder, "position_history"), km, minutes)


def traffic_density(spark: SparkSession, folder: str, degrees: float = 0.25) -> DataFrame:
    """How many vessels passed each patch of sea, and on how many days, as a density layer for the map."""
    return movements.traffic_density(read_table(spark, folder, "position_history"), degrees)


def port_waiting_times(spark: SparkSession, folder: str) -> DataFrame:
    """How long vessels lie at anchor before they get a berth, per port and month."""
    return harbours.port_waiting_times(read_table(spark, folder, "position_history"))


def arrival_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """When each vessel on its way will arrive, judged by the fleet's past voyages between the same ports."""
    return harbours.arrival_forecast(read_table(spark, folder, "position_history"))


def area_visits(spark: SparkSession, folder: str, areas: Mapping[str, Sequence[sea_areas.Ring]] = AREAS) -> DataFrame:
    """When each vessel entered and left given sea areas."""
    return sea_areas.area_visits(read_table(spark, folder, "position_history"), areas)


def simplified_trails(spark: SparkSession, folder: str, km: float = 5) -> DataFrame:
    """The few positions of each trail from which all others can be read within ``km``."""
    return simplify.simplified_trails(read_table(spark, folder, "position_history"), km)


def implausible_positions(spark: SparkSession, folder: str, knots: float = 60) -> DataFrame:
    """Positions that a vessel of at most ``knots`` cannot have reached, or that contradict others."""
    return plausible.implausible_positions(read_table(spark, folder, "position_history"), knots)


# DuckDB statements: reports with a vessel number and an instant, ``placed``
# if their coordinates are on the globe; then one position per instant.
TIMED_SQL = f"""
timed AS (
  SELECT *, coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS placed
  FROM (SELECT *, {EVENT_TIME_SQL} AS event_time FROM position_history)
  WHERE imo IS NOT NULL AND event_time IS NOT NULL
)"""

INSTANTS_SQL = """
instants AS (
  SELECT imo, event_time, min({'a': latitude, 'b': longitude}) FILTER (WHERE placed) AS spot FROM timed GROUP BY ALL
)"""


def km_sql(a: str, b: str) -> str:
    """DuckDB expression for the distance between two structs of latitude ``a`` and longitude ``b``."""
    h = f"pow(sin(radians({b}.a - {a}.a) / 2), 2) + cos(radians({a}.a)) * cos(radians({b}.a)) * pow(sin(radians({b}.b - {a}.b) / 2), 2)"
    return f"6371 * 2 * asin(sqrt({h}))"


VOYAGES_SQL = """
sightings AS (
  SELECT imo, event_time, min(lower(current_port)) AS port FROM timed
  WHERE navigationalStatus IN ('At anchor', 'Moored') AND current_port <> '' GROUP BY ALL
),
voyages AS (
  SELECT * FROM (
    SELECT imo, lag(port) OVER w AS from_port, lag(event_time) OVER w AS departure_time, port AS to_port, event_time AS arrival_time
    FROM sightings WINDOW w AS (PARTITION BY imo ORDER BY event_time))
  WHERE from_port <> to_port
)"""

PORT_VOYAGES_SQL = f"""
WITH {TIMED_SQL}, {INSTANTS_SQL}, {VOYAGES_SQL},
neighbours AS (
  SELECT imo, lag(event_time) OVER w AS leg_start, event_time AS leg_end, lag(spot) OVER w AS last_spot, spot
  FROM instants WHERE spot IS NOT NULL WINDOW w AS (PARTITION BY imo ORDER BY event_time)
),
legs AS (SELECT *, {km_sql("last_spot", "spot")} AS km FROM neighbours)
SELECT v.*, (SELECT sum(km) FROM legs l WHERE l.imo = v.imo AND leg_start >= departure_time AND leg_end <= arrival_time) AS distance_km
FROM voyages v
"""

ETA_ACCURACY_SQL = f"""
WITH {TIMED_SQL},
stated AS (
  SELECT imo, destination, eta_time AS eta, min(event_time) AS stated_at
  FROM (SELECT *, {EVENT_TIME_SQL.replace("timeStamp", "ETA")} AS eta_time FROM timed)
  WHERE destination <> '' AND eta_time IS NOT NULL GROUP BY ALL
),
arrived AS (
  SELECT s.*, min(t.event_time) AS arrived_at FROM stated s LEFT JOIN timed t
  ON t.imo = s.imo AND t.event_time >= s.stated_at AND t.navigationalStatus IN ('At anchor', 'Moored')
     AND (lower(t.current_port) = lower(s.destination) OR starts_with(lower(t.current_port), lower(s.destination) || ' - '))
  GROUP BY ALL
)
SELECT *, (epoch_us(arrived_at) - epoch_us(eta)) / 3600000000 AS error_hours FROM arrived
"""

REPORTING_GAPS_SQL = f"""
WITH {TIMED_SQL}, {INSTANTS_SQL},
next AS (
  SELECT imo, event_time AS gap_start, lead(event_time) OVER w AS gap_end, spot, lead(spot) OVER w AS next_spot
  FROM instants WINDOW w AS (PARTITION BY imo ORDER BY event_time)
),
gaps AS (
  SELECT imo, gap_start, gap_end, gap_end IS NULL AS is_open,
         (epoch_us(coalesce(gap_end, (SELECT max(event_time) FROM timed))) - epoch_us(gap_start)) / 3600000000 AS gap_hours,
         {km_sql("spot", "next_spot")} AS moved_km
  FROM next
)
SELECT * FROM gaps WHERE gap_hours > 24
"""

VESSEL_ENCOUNTERS_SQL = f"""
WITH {TIMED_SQL},
spots AS (SELECT DISTINCT imo, event_time, {{'a': latitude, 'b': longitude}} AS spot FROM timed WHERE placed),
met AS (
  SELECT a.imo AS imo_a, b.imo AS imo_b, a.event_time AS time_a, b.event_time AS time_b, {km_sql("a.spot", "b.spot")} AS km
  FROM spots a JOIN spots b ON a.imo < b.imo AND b.event_time BETWEEN a.event_time - INTERVAL 1 HOUR AND a.event_time + INTERVAL 1 HOUR
)
SELECT imo_a, imo_b, min(km) AS closest_km, min(least(time_a, time_b)) AS first_met, max(greatest(time_a, time_b)) AS last_met
FROM met WHERE km <= 2 GROUP BY ALL
"""

TRAFFIC_DENSITY_SQL = f"""
WITH r AS (
  SELECT imo, floor(latitude / 0.25) * 0.25 AS south,
         floor(CASE WHEN longitude = 180 THEN -180 ELSE longitude END / 0.25) * 0.25 AS west, CAST({EVENT_TIME_SQL} AS DATE) AS day
  FROM position_history WHERE imo IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT south, west, count(DISTINCT imo) AS vessels, count(DISTINCT (imo, day)) FILTER (WHERE day IS NOT NULL) AS vessel_days
FROM r GROUP BY ALL
"""

PORT_WAITING_TIMES_SQL = f"""
WITH {TIMED_SQL}, {VOYAGES_SQL},
marked AS (
  SELECT *, lag(port) OVER (PARTITION BY imo ORDER BY event_time) IS DISTINCT FROM port AS starts,
         EXISTS (FROM timed t WHERE t.imo = s.imo AND t.event_time = s.event_time AND navigationalStatus = 'Moored' AND lower(current_port) = port) AS moored
  FROM sightings s
),
visits AS (
  SELECT imo, port, min(event_time) AS started_at, min(event_time) FILTER (WHERE moored) AS berthed_at
  FROM (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY imo ORDER BY event_time) AS visit FROM marked) GROUP BY imo, port, visit
),
waits AS (SELECT *, (epoch_us(berthed_at) - epoch_us(started_at)) / 3600000000 AS hours FROM visits)
SELECT port, CAST(date_trunc('month', started_at) AS DATE) AS month, count(*) AS visits, count(hours) AS berthed,
       count(*) FILTER (WHERE hours > 0) AS waited, median(hours) AS median_wait_hours, max(hours) AS max_wait_hours
FROM waits GROUP BY ALL
"""

ARRIVAL_FORECAST_SQL = f"""
WITH {TIMED_SQL}, {VOYAGES_SQL},
departed AS (SELECT imo, arg_max(port, event_time) AS from_port, max(event_time) AS departure_time FROM sightings GROUP BY imo),
bound AS (
  SELECT d.*, destination FROM departed d JOIN timed t ON t.imo = d.imo AND t.event_time > d.departure_time AND destination <> ''
  QUALIFY row_number() OVER (PARTITION BY d.imo ORDER BY t.event_time DESC, destination) = 1
)
SELECT b.imo, b.from_port, b.departure_time, b.destination, count(v.imo) AS past_voyages,
       b.departure_time + to_microseconds(CAST(floor(median(epoch_us(v.arrival_time) - epoch_us(v.departure_time))) AS BIGINT)) AS expected_arrival
FROM bound b LEFT JOIN voyages v ON v.from_port = b.from_port
     AND (v.to_port = lower(b.destination) OR starts_with(v.to_port, lower(b.destination) || ' - '))
GROUP BY b.imo, b.from_port, b.departure_time, b.destination
"""

SIDES_SQL = ", ".join(
    f"('{name}', {float(a[0])}, {float(a[1])}, {float(b[0])}, {float(b[1])})"
    for name, rings in AREAS.items() for ring in rings for a, b in zip(ring, [*ring[1:], ring[0]])
)

# A point is inside if an odd number of an area's sides, those of its holes included, lie east of it.
AREA_VISITS_SQL = f"""
WITH {TIMED_SQL}, {INSTANTS_SQL},
sides(area, y1, x1, y2, x2) AS (VALUES {SIDES_SQL}),
located AS (
  SELECT area, imo, event_time, count(*) FILTER (
    WHERE (y1 > spot.a) <> (y2 > spot.a) AND spot.b + turn < (x2 - x1) * (spot.a - y1) / (y2 - y1) + x1) % 2 = 1 AS inside
  FROM instants, sides, (VALUES (0), (360)) AS turns(turn) WHERE spot IS NOT NULL GROUP BY ALL
),
numbered AS (
  SELECT *, row_number() OVER w - count(*) FILTER (WHERE inside) OVER w AS run, max(event_time) OVER (PARTITION BY imo) AS last
  FROM located WINDOW w AS (PARTITION BY area, imo ORDER BY event_time)
)
SELECT area, imo, min(event_time) AS entered_at, max(event_time) AS left_at, count(*) AS positions, max(event_time) = any_value(last) AS still_inside
FROM numbered WHERE inside GROUP BY area, imo, run
"""
