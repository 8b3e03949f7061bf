"""Which sea areas vessels were in, and from when to when."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.timeline import successive_pairs, timed_reports, vessel_instants, with_next_mark

Ring = Sequence[tuple[float, float]]


def in_ring(lat: Column, lon: Column, ring: Ring) -> Column:
    """Whether a point lies within a ring of ``(latitude, longitude)`` corners, joined by lines straight in degrees.

    A ring across the 180 degree meridian goes on counting: 220 is -140. A
    point on a line may count as either side.
    """
    sides = []
    for start, end in zip(ring, [*ring[1:], ring[0]]):
        (south, at), (north, to) = sorted([tuple(start), tuple(end)])
        if south < north:
            sides.append(F.struct(*[F.lit(float(value)).alias(name) for name, value in
                                    [("south", south), ("north", north), ("at", at), ("slope", (to - at) / (north - south))]]))
    if not sides:
        return F.lit(False)
    lats, lons = zip(*ring)
    lines = F.array(*sides)

    def within(turns: int) -> Column:
        x = lon + 360.0 * turns
        east_of_it = F.filter(lines, lambda s: (lat >= s["south"]) & (lat < s["north"]) & (x < s["at"] + (lat - s["south"]) * s["slope"]))
        return x.between(min(lons), max(lons)) & (F.size(east_of_it) % 2 == 1)

    turns = range(math.ceil((min(lons) - 180) / 360), math.floor((max(lons) + 180) / 360) + 1)
    return lat.between(min(lats), max(lats)) & reduce(Column.__or__, [within(n) for n in turns])


def areas_at(lat: Column, lon: Column, areas: Mapping[str, Sequence[Ring]]) -> Column:
    """Names of the ``areas`` that hold a point. Each has an outer ring, followed by its holes."""
    names = [F.when(reduce(lambda inside, hole: inside & ~in_ring(lat, lon, hole), holes, in_ring(lat, lon, outer)), F.lit(name))
             for name, (outer, *holes) in areas.items()]
    return F.array_compact(F.array(*names))


def area_visits(history: DataFrame, areas: Mapping[str, Sequence[Ring]]) -> DataFrame:
    """Each vessel's stays in ``areas``: unbroken runs of its known positions there, one position per instant."""
    spots = vessel_instants(timed_reports(history).where(F.col("position").isNotNull()))
    spots = spots.select("imo", "event_time", areas_at(F.col("position.latitude"), F.col("position.longitude"), areas).alias("areas"))
    last = spots.groupBy("imo").agg(F.max(F.struct("event_time", "areas")).alias("last"))
    exits = successive_pairs(spots).select("imo", F.col("before.event_time").alias("event_time"),
                                           F.explode(F.array_except("before.areas", "after.areas")).alias("area"))
    exits = exits.unionByName(last.select("imo", "last.event_time", F.explode("last.areas").alias("area")))
    inside = spots.select("imo", "event_time", F.explode("areas").alias("area"))
    stays = with_next_mark(inside, exits, ["imo", "area"], "event_time").groupBy("area", "imo", F.col("next_mark").alias("left_at")).agg(
        F.min("event_time").alias("entered_at"), F.count("*").alias("positions"))
    return stays.join(last, "imo").select("area", "imo", "entered_at", "left_at", "positions",
                                          (F.col("left_at") == F.col("last.event_time")).alias("still_inside"))
