"""Reported positions that a vessel cannot have reached.

One position can be reached from another if the vessel is fast enough. What
can be reached from a reachable position can itself be reached, so a vessel's
longest chains of reachable positions follow from each position's place in a
chain that ends, and in one that starts, there.

Positions half the globe apart can be reached from each other after some days.
A jump hence concerns positions within that time of it alone: all others are
in every longest chain. Only the stretches around jumps are looked at.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.geo import EARTH_RADIUS_KM, distances_km, position_gap_km
from tidewater.operators.timeline import successive_pairs, timed_reports, with_next_mark
from tidewater.session import materialize

KNOT_KMH = 1.852
# Positions compared at once.
BLOCK = 64


def reach_test(at: np.ndarray, latitude: np.ndarray, longitude: np.ndarray, points: np.ndarray, km_per_micro: float) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of two arrays of places in the trail: the matrix that tells which of the first lead to which of the second.

    ``at`` rises from 0, ``points`` are the positions on the unit sphere.
    """
    x, y, z = points.T.copy()
    half = at * (km_per_micro / EARTH_RADIUS_KM / 2)
    sine, cosine = np.sin(half), np.cos(half)

    def leads(j: np.ndarray, i: np.ndarray) -> np.ndarray:
        excess = (x[j][:, None] - x[i]) ** 2
        excess += (y[j][:, None] - y[i]) ** 2
        excess += (z[j][:, None] - z[i]) ** 2
        # The longest chord that the time allows is twice the sine of half the angle sailed; 3 is beyond any chord.
        most = 2 * (np.outer(cosine[j], sine[i]) - np.outer(sine[j], cosine[i]))
        if half[i].max() - half[j].min() > math.pi / 2:
            passed = half[i] - half[j][:, None]
            most[passed > math.pi / 2] = 3
            most[passed < 0] = -1
        np.sqrt(excess, out=excess)
        excess -= most
        reached = excess <= 0
        # Within a few millimetres of the limit, the distance itself decides.
        close = np.abs(excess, out=excess) <= 1e-9
        a, b = (part[at_place] for part, at_place in zip((j, i), np.nonzero(close)))
        passed = at[b] - at[a]
        reached[close] = (passed > 0) & (distances_km(latitude[a], longitude[a], latitude[b], longitude[b]) <= passed * km_per_micro)
        return reached

    return leads


def chain_places(at: np.ndarray, latitude: np.ndarray, longitude: np.ndarray, km_per_micro: float) -> np.ndarray:
    """Per position, in time order, its place (from 0) in the longest chain that ends there.

    The trail is cut into blocks of positions that follow each other. Most
    earlier blocks lie so near, or so far, that all or none of their positions
    lead to a block. Positions are compared one by one only with those blocks
    in between that can lengthen a chain.
    """
    at = np.abs(at - at[0])
    lat, lon = np.radians(latitude), np.radians(longitude)
    points = np.column_stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])
    leads = reach_test(at, latitude, longitude, points, km_per_micro)
    length = lambda vectors: np.sqrt((vectors**2).sum(axis=1))

    def longest_chord(micros: np.ndarray) -> np.ndarray:
        angle = micros * (km_per_micro / EARTH_RADIUS_KM)
        return np.where(angle > math.pi * (1 + 1e-9), 3, 2 * np.sin(angle.clip(0, math.pi) / 2))

    starts = np.arange(0, len(at), BLOCK)
    sizes = np.diff(starts, append=len(at))
    centre = np.add.reduceat(points, starts) / sizes[:, None]
    radius = np.maximum.reduceat(length(points - np.repeat(centre, sizes, axis=0)), starts)
    first, last = at[starts], at[starts + sizes - 1]
    # The highest place in each block, and in all blocks up to it.
    top, highest = np.zeros(len(starts), int), np.zeros(len(starts), int)
    places = np.zeros(len(at), int)
    for b, start in enumerate(starts):
        here = np.arange(start, start + sizes[b])
        least, begin, width, unsure = 0, b, BLOCK, np.zeros(0, int)
        # Look further back as long as a block there may hold a place that counts.
        while begin and highest[begin - 1] >= least:
            begin, width = max(0, begin - width), 4 * width
            past = slice(begin, b)
            apart, extent = length(centre[past] - centre[b]), radius[past] + radius[b] + 1e-9
            all_lead = (apart + extent <= longest_chord(first[b] - last[past])) & (last[past] < first[b])
            least = top[past][all_lead].max(initial=-1) + 1
            some_lead = ~all_lead & (top[past] >= least) & (apart - extent <= longest_chord(last[b] - first[past]))
            unsure = begin + np.flatnonzero(some_lead)
        place = np.full(len(here), least)
        unsure = unsure[np.argsort(-top[unsure], kind="stable")]
        for n in range(0, len(unsure), 4):
            if top[unsure[n]] < place.min():
                break
            before = (starts[unsure[n : n + 4], None] + np.arange(BLOCK)).ravel()
            before = before[places[before] >= place.min()]
            waiting = np.flatnonzero(place <= top[unsure[n]])
            place[waiting] = np.maximum(place[waiting], (leads(before, here[waiting]) * (places[before] + 1)[:, None]).max(axis=0))
        for n, follows in enumerate(leads(here, here).astype(int)):
            np.maximum(place, follows * (place[n] + 1), out=place)
        places[here] = place
        top[b] = place.max()
        highest[b] = max(top[b], highest[b - 1])
    return places


def chain_verdicts(at: np.ndarray, latitude: np.ndarray, longitude: np.ndarray, km_per_micro: float) -> np.ndarray:
    """Per position, in time order: None if all longest chains hold it, 'doubtful' if some do, 'implausible' if none does."""
    before = chain_places(at, latitude, longitude, km_per_micro)
    after = chain_places(at[::-1], latitude[::-1], longitude[::-1], km_per_micro)[::-1]
    in_longest = before + after == before.max()
    rivals = np.bincount(before[in_longest], minlength=before.max() + 1)
    return np.where(~in_longest, "implausible", np.where(rivals[before] > 1, "doubtful", None))


def implausible_positions(history: DataFrame, knots: float = 60) -> DataFrame:
    """``(imo, event_time, latitude, longitude, verdict)`` of positions that aren't in all longest chains of their vessel.

    A vessel is taken to sail at most ``knots``. A stretch around jumps that
    follow each other within days is handled in one task, with about 100
    bytes a position.
    """
    speed = knots * KNOT_KMH / 3_600_000_000
    span = math.ceil(math.pi * EARTH_RADIUS_KM / speed) + 1
    spots = timed_reports(history).where(F.col("position").isNotNull()).select("imo", "event_time", "position").distinct()
    instants = spots.groupBy("imo", "event_time").agg(F.min("position").alias("position"), F.count("*").alias("positions"))
    micros = lambda column: F.unix_micros(column)
    passed = micros("after.event_time") - micros("before.event_time")
    too_far = position_gap_km(F.col("before.position"), F.col("after.position")) > passed * F.lit(speed * (1 - 1e-9))
    jumps = successive_pairs(instants.drop("positions")).where(too_far)
    marks = jumps.select("imo", F.explode(F.array("before.event_time", "after.event_time")).alias("event_time"))
    marks = materialize(marks.union(instants.where("positions > 1").select("imo", "event_time")).distinct())
    # Stretches: marks at most two spans apart belong together.
    breaks = successive_pairs(marks).where(passed > 2 * span)
    first = marks.groupBy("imo").agg(F.min("event_time").alias("event_time"), F.max("event_time").alias("last"))
    starts = first.select("imo", "event_time").union(breaks.select("imo", "after.event_time"))
    ends = first.select("imo", F.col("last").alias("event_time")).union(breaks.select("imo", "before.event_time"))
    stretches = with_next_mark(starts.withColumnRenamed("event_time", "start"), ends, ["imo"], "start")
    stretches = materialize(stretches.select("imo", (micros("start") - span).alias("start"), F.timestamp_micros(micros("next_mark") + span).alias("event_time")))
    near = with_next_mark(spots, stretches, ["imo"], "event_time").where(F.col("next_mark").isNotNull())
    near = near.join(stretches.withColumnRenamed("event_time", "next_mark"), ["imo", "next_mark"]).where(micros("event_time") >= F.col("start"))

    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        verdict = chain_verdicts(*(rows[name].to_numpy() for name in ("at", "latitude", "longitude")), speed)
        return rows.assign(verdict=verdict).dropna(subset="verdict").drop(columns="stretch")

    judged = near.select("imo", micros("event_time").alias("at"), "position.*", F.col("start").alias("stretch")).groupBy("imo", "stretch").applyInPandas(
        judge, "imo int, at long, latitude double, longitude double, verdict string")
    return judged.select("imo", F.timestamp_micros("at").alias("event_time"), "latitude", "longitude", "verdict")
