"""Trails with far fewer points, from which every position can still be read within a known error.

A vessel's trail is cut at the position farthest from the straight path
between its ends, then each part likewise, until all positions lie near the
path. Parts are independent of each other. So a task takes whole trails, and
only trails too long for one are first cut by Spark, each at the same places.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.geo import distances_km
from tidewater.operators.timeline import timed_reports, vessel_instants
from tidewater.session import materialize

# Positions that a task simplifies at once.
TASK_POSITIONS = 500_000
POINT = ["at", "latitude", "longitude"]


def off_path_km(at, latitude, longitude, start_at, start_latitude, start_longitude, end_at, end_latitude, end_longitude) -> np.ndarray:
    """How far points are from where a path from start to end is at their time, in km to 6 decimals.

    The path runs evenly in time, latitude and longitude, the short way round
    the globe, and east if both ways are equal.
    """
    share = (at - start_at) / (end_at - start_at)
    turn = (end_longitude - start_longitude) % 360
    turn = np.where(turn > 180, turn - 360, turn)
    path = start_latitude + share * (end_latitude - start_latitude), start_longitude + share * turn
    return np.round(distances_km(latitude, longitude, *path), 6)


def kept_points(at: np.ndarray, latitude: np.ndarray, longitude: np.ndarray, km: float) -> np.ndarray:
    """Which points of a trail, given in time order, are kept."""
    kept = np.zeros(len(at), bool)
    kept[[0, -1]] = True
    parts = [(0, len(at) - 1)]
    while parts:
        start, end = parts.pop()
        if end - start < 2:
            continue
        between = slice(start + 1, end)
        ends = [column[i] for i in (start, end) for column in (at, latitude, longitude)]
        errors = off_path_km(at[between], latitude[between], longitude[between], *ends)
        farthest = int(errors.argmax())
        if errors[farthest] > km:
            cut = start + 1 + farthest
            kept[cut] = True
            parts += [(start, cut), (cut, end)]
    return kept


def _cut_long_parts(parts: DataFrame, km: float, most: int) -> DataFrame:
    """``parts`` in which none has more than ``most`` points; where two parts meet, both hold the point."""

    @F.pandas_udf("double")
    def error(*columns: pd.Series) -> pd.Series:
        return pd.Series(off_path_km(*columns))

    while True:
        ends = parts.groupBy("imo", "part").agg(F.count("*").alias("points"), F.min(F.struct(*POINT)).alias("start"), F.max(F.struct(*POINT)).alias("end"))
        long_ones = materialize(ends.where(F.col("points") > most).drop("points"))
        if long_ones.isEmpty():
            return parts
        points = parts.join(long_ones, ["imo", "part"])
        inner = points.where((F.col("at") > F.col("start.at")) & (F.col("at") < F.col("end.at")))
        errors = inner.withColumn("error", error(*POINT, *[f"{end}.{name}" for end in ("start", "end") for name in POINT]))
        farthest = errors.groupBy("imo", "part").agg(F.max(F.struct("error", (-F.col("at")).alias("before"))).alias("worst"))
        points = points.join(farthest, ["imo", "part"])
        cut = -F.col("worst.before")
        first, second = F.when(F.col("at") <= cut, F.col("part")), F.when(F.col("at") >= cut, cut)
        is_end = F.col("at").isin(F.col("start.at"), F.col("end.at"))
        to = F.when(F.col("worst.error") > km, F.array_compact(F.array(first, second))).when(is_end, F.array("part"))
        done = points.select("imo", *POINT, F.explode(to).alias("part"))
        parts = materialize(parts.join(long_ones, ["imo", "part"], "left_anti").unionByName(done))


def simplified_trails(history: DataFrame, km: float = 5, most: int = TASK_POSITIONS) -> DataFrame:
    """The positions that each vessel's trail keeps, if all others are to lie within ``km`` of the path between them.

    A trail has one position per instant. Its first and last are kept.
    """
    spots = vessel_instants(timed_reports(history).where(F.col("position").isNotNull()))
    points = spots.select("imo", F.unix_micros("event_time").alias("at"), "position.*", F.lit(-(2**63)).alias("part"))

    def simplify(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("at")
        return part[kept_points(*(part[name].to_numpy() for name in POINT), km)][["imo", *POINT]]

    kept = _cut_long_parts(points, km, most).groupBy("imo", "part").applyInPandas(simplify, "imo int, at long, latitude double, longitude double")
    return kept.distinct().select("imo", F.timestamp_micros("at").alias("event_time"), "latitude", "longitude")
