"""How long vessels wait for a berth, and when those on their way will arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.instants import hours_between, utc_date
from tidewater.functions.status import STATUS_LABELS
from tidewater.operators.movements import place_names, port_instants, port_sightings, voyages_between
from tidewater.operators.timeline import successive_pairs, timed_reports, with_next_mark
from tidewater.session import materialize

MOORED = STATUS_LABELS[5]


def port_visits(history: DataFrame) -> DataFrame:
    """``(imo, port, started_at, berthed_at)``: unbroken runs of a vessel's sightings at one port.

    ``berthed_at`` is the first sighting of the run at which the vessel is
    moored, null if it never is.
    """
    reports = timed_reports(history).withColumn("waits", F.col("navigationalStatus") != MOORED)
    # Of several ports at one instant the least name; there, being moored goes before lying at anchor.
    least = port_sightings(reports, "waits").groupBy("imo", "event_time").agg(F.min(F.struct("port", "waits")).alias("least"))
    sightings = materialize(least.select("imo", "event_time", "least.*"))
    first = sightings.groupBy("imo").agg(F.min(F.struct("event_time", "port", "waits")).alias("after"))
    changes = successive_pairs(sightings).where("before.port <> after.port").select("imo", "after")
    visits = materialize(first.unionByName(changes).select("imo", "after.port", F.col("after.event_time").alias("started_at")))
    # Instants are whole microseconds, so the next start is at least one later.
    later = visits.withColumn("later", F.timestamp_micros(F.unix_micros("started_at") + 1))
    starts = visits.withColumnRenamed("started_at", "event_time")
    visits = materialize(with_next_mark(later, starts, ["imo"], "later").withColumnRenamed("next_mark", "next_start").drop("later"))
    visits = with_next_mark(visits, sightings.where("not waits"), ["imo"], "started_at")
    in_time = F.col("next_start").isNull() | (F.col("next_mark") < F.col("next_start"))
    return visits.select("imo", "port", "started_at", F.when(in_time, F.col("next_mark")).alias("berthed_at"))


def port_waiting_times(history: DataFrame) -> DataFrame:
    """Per port and UTC month in which visits started: visits, how many berthed or had to wait, and for how long.

    The waits are those of visits that berth, 0 if they do so at once. Their
    median holds the distinct waits of one port and month in a task.
    """
    visits = port_visits(history).withColumn("hours", hours_between(F.col("started_at"), F.col("berthed_at")))
    return visits.groupBy("port", F.trunc(utc_date(F.col("started_at")), "month").alias("month")).agg(
        F.count("*").alias("visits"), F.count("hours").alias("berthed"), F.count_if(F.col("hours") > 0).alias("waited"),
        F.median("hours").alias("median_wait_hours"), F.max("hours").alias("max_wait_hours"),
    )


def arrival_forecast(history: DataFrame) -> DataFrame:
    """When each vessel that left its last port for a stated destination will be there.

    The forecast is the median duration of the fleet's voyages from that port
    to the destination, counted from the vessel's last sighting in port. It is
    null if nobody has sailed there yet, and lies in the past for a vessel
    that is late.
    """
    reports = timed_reports(history)
    sightings = port_instants(reports)
    left = sightings.groupBy("imo").agg(F.max(F.struct("event_time", "port")).alias("last"))
    # The least of these is the latest statement; of several at one instant, the least name.
    statement = F.struct((-F.unix_micros("event_time")).alias("age"), "destination")
    bound = reports.where(F.col("destination") != "").groupBy("imo").agg(F.min(statement).alias("stated"))
    under_way = left.join(bound, "imo").where(-F.col("stated.age") > F.unix_micros("last.event_time")).select(
        "imo", F.col("last.port").alias("from_port"), F.col("last.event_time").alias("departure_time"), "stated.destination",
        F.lower("stated.destination").alias("place"),
    )
    duration = F.unix_micros("arrival_time") - F.unix_micros("departure_time")
    sailed = voyages_between(sightings).select("from_port", F.explode(place_names(F.col("to_port"))).alias("place"), duration.alias("micros"))
    usual = sailed.groupBy("from_port", "place").agg(F.count("*").alias("voyages"), F.median("micros").alias("micros"))
    arrival = F.timestamp_micros(F.unix_micros("departure_time") + F.floor("micros"))
    return under_way.join(usual, ["from_port", "place"], "left").select(
        "imo", "from_port", "departure_time", "destination",
        F.coalesce("voyages", F.lit(0)).alias("past_voyages"), arrival.alias("expected_arrival"),
    )
