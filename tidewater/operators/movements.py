"""What vessels did between reports: voyages, arrivals against their ETA, silences, encounters and traffic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.geo import EARTH_RADIUS_KM, position, position_gap_km
from tidewater.functions.instants import event_time, hours_between, utc_date
from tidewater.functions.status import PORT_STATUS_CODES, STATUS_LABELS
from tidewater.operators.timeline import successive_pairs, timed_reports, vessel_instants, with_next_mark

IN_PORT = [STATUS_LABELS[code] for code in PORT_STATUS_CODES]


def port_sightings(reports: DataFrame, *keep: str) -> DataFrame:
    """``(imo, event_time, port)`` and ``keep`` of vessels anchored or moored at a named port, in lower case."""
    seen = reports.where(F.col("navigationalStatus").isin(IN_PORT) & (F.col("current_port") != ""))
    return seen.select("imo", "event_time", F.lower("current_port").alias("port"), *keep)


def port_instants(reports: DataFrame) -> DataFrame:
    """``port_sightings`` with one row per vessel and instant: of several ports the least name."""
    return port_sightings(reports).groupBy("imo", "event_time").agg(F.min("port").alias("port"))


def voyages_between(sightings: DataFrame) -> DataFrame:
    """Voyages without their distance: every two ``port_instants`` in a row at different ports."""
    return successive_pairs(sightings).where("before.port <> after.port").select(
        "imo", F.col("before.port").alias("from_port"), F.col("before.event_time").alias("departure_time"),
        F.col("after.port").alias("to_port"), F.col("after.event_time").alias("arrival_time"),
    )


def place_names(port: Column) -> Column:
    """The names a destination may give a port by: its label, and every part of it that ends before a ' - '."""
    cuts = F.filter(F.sequence(F.lit(1), F.length(port)), lambda i: F.substring(port, i, F.lit(3)) == " - ")
    return F.array_append(F.transform(cuts, lambda i: F.substring(port, F.lit(1), i - 1)), port)


def port_voyages(history: DataFrame) -> DataFrame:
    """Each vessel's voyages: two sightings in a row at different ports, and the distance sailed between them.

    Of several ports at one instant the least name counts. A leg between two
    known positions belongs to the voyage that ends at the next sighting, if
    it does not begin before that voyage. Without a leg the distance is null.
    """
    reports = timed_reports(history)
    sightings = port_instants(reports)
    voyages = voyages_between(sightings)
    legs = successive_pairs(vessel_instants(reports.where(F.col("position").isNotNull()))).select(
        "imo", F.col("before.event_time").alias("leg_start"), F.col("after.event_time").alias("leg_end"),
        position_gap_km(F.col("before.position"), F.col("after.position")).alias("km"),
    )
    legs = with_next_mark(legs, sightings, ["imo"], "leg_end").withColumnRenamed("next_mark", "arrival_time")
    sailed = legs.join(voyages.select("imo", "departure_time", "arrival_time"), ["imo", "arrival_time"])
    sailed = sailed.where(F.col("leg_start") >= F.col("departure_time"))
    distances = sailed.groupBy("imo", "arrival_time").agg(F.sum("km").alias("distance_km"))
    return voyages.join(distances, ["imo", "arrival_time"], "left").select(*voyages.columns, "distance_km")


def eta_accuracy(history: DataFrame) -> DataFrame:
    """Each stated arrival (vessel, destination, ETA) against the vessel's first sighting there from then on.

    A port is the destination if its label is the destination's name, or
    begins with it before a ' - ', in any case.
    """
    reports = timed_reports(history)
    stated = reports.withColumn("eta", event_time(F.col("ETA"))).where((F.col("destination") != "") & F.col("eta").isNotNull())
    stated = stated.groupBy("imo", "destination", "eta").agg(F.min("event_time").alias("stated_at"))
    arrivals = port_sightings(reports).select("imo", "event_time", F.explode(place_names(F.col("port"))).alias("place")).distinct()
    met = with_next_mark(stated.withColumn("place", F.lower("destination")), arrivals, ["imo", "place"], "stated_at")
    return met.select("imo", "destination", "eta", "stated_at", F.col("next_mark").alias("arrived_at"),
                      hours_between(F.col("eta"), F.col("next_mark")).alias("error_hours"))


def reporting_gaps(history: DataFrame, hours: float = 24) -> DataFrame:
    """Silences of more than ``hours``, those that last until the fleet's latest report included.

    ``moved_km`` is null for a silence that still lasts, or without a known
    position at both ends.
    """
    instants = vessel_instants(timed_reports(history))
    length = hours_between(F.col("gap_start"), F.col("gap_end"))
    closed = successive_pairs(instants).select(
        "imo", F.col("before.event_time").alias("gap_start"), F.col("after.event_time").alias("gap_end"),
        position_gap_km(F.col("before.position"), F.col("after.position")).alias("moved_km"),
    ).select("imo", "gap_start", "gap_end", F.lit(False).alias("is_open"), length.alias("gap_hours"), "moved_km")
    last = instants.groupBy("imo").agg(F.max("event_time").alias("gap_start"))
    latest = last.agg(F.max(F.unix_micros("gap_start"))).first()[0]
    still = hours_between(F.col("gap_start"), F.timestamp_micros(F.lit(latest).cast("long")))
    still_open = last.select("imo", "gap_start", F.lit(None).cast("timestamp").alias("gap_end"), F.lit(True).alias("is_open"),
                             still.alias("gap_hours"), F.lit(None).cast("double").alias("moved_km"))
    return closed.unionByName(still_open).where(F.col("gap_hours") > hours)


def vessel_encounters(history: DataFrame, km: float = 2, minutes: float = 60) -> DataFrame:
    """Pairs of vessels with reports at most ``km`` and ``minutes`` apart: least distance, first and last such report.

    Reports are matched within cubes of space, so neither the 180 degree
    meridian nor a pole is a border, and spans of time. One side lies in one
    cell, the other in every cell within reach, so each pair is met once.
    """
    reports = timed_reports(history).where(F.col("position").isNotNull()).select("imo", "event_time", "position").distinct()
    lat, lon = F.radians("position.latitude"), F.radians("position.longitude")
    reach = km + 1e-6
    span = int(minutes * 60_000_000)
    axes = [
        (EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon), reach),
        (EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon), reach),
        (EARTH_RADIUS_KM * F.sin(lat), reach),
        (F.unix_micros("event_time"), max(span, 1)),
    ]
    names = ["_x", "_y", "_z", "_t"]
    # Cells four times as wide as the reach: most reports lie near few borders, so few copies are made.
    cell = lambda value, width: F.floor(value / F.lit(4 * width))
    left = reports.select(F.col("imo").alias("imo_a"), F.col("event_time").alias("time_a"), F.col("position").alias("position_a"),
                          *[cell(value, width).alias(name) for name, (value, width) in zip(names, axes)])
    right = reports.select(F.col("imo").alias("imo_b"), F.col("event_time").alias("time_b"), F.col("position").alias("position_b"),
                           *[F.sequence(cell(value - width, width), cell(value + width, width)).alias(name)
                             for name, (value, width) in zip(names, axes)])
    for name in names:
        right = right.withColumn(name, F.explode(name))
    apart = F.abs(F.unix_micros("time_a") - F.unix_micros("time_b"))
    near = left.join(right, names).where((F.col("imo_a") < F.col("imo_b")) & (apart <= span))
    near = near.withColumn("km", position_gap_km(F.col("position_a"), F.col("position_b"))).where(F.col("km") <= km)
    return near.groupBy("imo_a", "imo_b").agg(
        F.min("km").alias("closest_km"),
        F.min(F.least("time_a", "time_b")).alias("first_met"),
        F.max(F.greatest("time_a", "time_b")).alias("last_met"),
    )


def traffic_density(history: DataFrame, degrees: float = 0.25) -> DataFrame:
    """Vessels, and days on which each was there, per cell of ``degrees``; longitude 180 counts as -180."""
    lat, lon = F.col("latitude"), F.col("longitude")
    known = history.where(F.col("imo").isNotNull() & position(lat, lon).isNotNull())
    edge = lambda value: F.floor(value / F.lit(float(degrees))) * F.lit(float(degrees))
    visits = known.select(edge(lat).alias("south"), edge(F.when(lon == 180, -180.0).otherwise(lon)).alias("west"), "imo",
                          utc_date(event_time(F.col("timeStamp"))).alias("day")).distinct()
    vessels = visits.groupBy("south", "west", "imo").agg(F.count("day").alias("days"))
    return vessels.groupBy("south", "west").agg(F.count("imo").alias("vessels"), F.sum("days").alias("vessel_days"))
