"""Trails: a vessel's history less the points at its current position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.instants import event_time
from tidewater.operators.latest import latest_per_vessel
from tidewater.operators.ordering import number_rows
from tidewater.session import materialize

SAME_SPOT_DEGREES = 0.00001
MAX_BROADCAST_VESSELS = 5_000_000


def exclude_position(df: DataFrame, lat0: float, lon0: float, eps: float = SAME_SPOT_DEGREES) -> DataFrame:
    """Rows with both coordinates that are not within ``eps`` of a point on both axes."""
    lat, lon = F.col("latitude"), F.col("longitude")
    same = (F.abs(lat - F.lit(lat0)) < eps) & (F.abs(lon - F.lit(lon0)) < eps)
    return df.where(lat.isNotNull() & lon.isNotNull() & ~same)


def current_positions(history: DataFrame) -> tuple[DataFrame, int]:
    """``imo, _cur_lat, _cur_lon`` of each vessel's latest report, ready to join, and the vessel count.

    The table has one row per vessel. It is checkpointed to the shared folder
    and broadcast only when its count is within the bound, so the history
    side of the join is not shuffled.
    """
    latest = latest_per_vessel(history.where(F.col("imo").isNotNull()))
    cur = materialize(
        latest.select("imo", F.col("latitude").alias("_cur_lat"), F.col("longitude").alias("_cur_lon"))
    )
    n = cur.count()
    return (F.broadcast(cur) if n <= MAX_BROADCAST_VESSELS else cur), n


def _at_current_spot(eps: float):
    lat, lon = F.col("latitude"), F.col("longitude")
    cur_lat, cur_lon = F.col("_cur_lat"), F.col("_cur_lon")
    return (
        cur_lat.isNotNull()
        & cur_lon.isNotNull()
        & (F.abs(lat - cur_lat) < eps)
        & (F.abs(lon - cur_lon) < eps)
    )


def trail_points(history: DataFrame, eps: float = SAME_SPOT_DEGREES) -> DataFrame:
    """History points of every vessel that are not at its current position.

    Rows with a null imo or a missing coordinate give nothing. If the current
    position lacks a coordinate, no point of that vessel is excluded. Earlier
    visits to the current spot are excluded too.
    """
    return _trail_points(history, eps)[0]


def _trail_points(history: DataFrame, eps: float) -> tuple[DataFrame, int]:
    cur, vessels = current_positions(history)
    lat, lon = F.col("latitude"), F.col("longitude")
    points = history.where(F.col("imo").isNotNull() & lat.isNotNull() & lon.isNotNull())
    joined = points.join(cur, on="imo", how="inner")
    return joined.where(~_at_current_spot(eps)).drop("_cur_lat", "_cur_lon"), vessels


def trail_point_counts(history: DataFrame, eps: float = SAME_SPOT_DEGREES) -> DataFrame:
    """Points per vessel (null imo as its own group) and in total, with how many remain as trail points.

    The per-vessel counts are a partial/final aggregate; the total row is
    summed from that small table, so it exists even for an empty history.
    """
    cur, _ = current_positions(history)
    lat, lon = F.col("latitude"), F.col("longitude")
    flagged = history.select("imo", "latitude", "longitude").join(cur, on="imo", how="left")
    kept = (F.col("imo").isNotNull() & lat.isNotNull() & lon.isNotNull() & ~_at_current_spot(eps)).cast("long")
    counted = flagged.withColumn("_kept", F.coalesce(kept, F.lit(0)))
    per_vessel = materialize(
        counted.groupBy("imo").agg(F.count(F.lit(1)).alias("points"), F.sum("_kept").alias("trail_points"))
    )
    total = per_vessel.agg(
        F.coalesce(F.sum("points"), F.lit(0)).alias("points"),
        F.coalesce(F.sum("trail_points"), F.lit(0)).alias("trail_points"),
    )
    return per_vessel.select(F.lit(False).alias("is_total"), "imo", "points", "trail_points").unionByName(
        total.select(F.lit(True).alias("is_total"), F.lit(None).cast("int").alias("imo"), "points", "trail_points")
    )


def newest_first(df: DataFrame, name: str = "point_index", tie_break: list[str] | None = None,
                 max_vessels: int | None = None, partitions: int | None = None) -> DataFrame:
    """Numbers each vessel's rows 1, 2, ... by report instant, newest first, rows without an instant last.

    ``tie_break`` columns (ascending, nulls first) order rows with equal
    instants; when they cover every output column the numbering is the same
    on every run, since only identical rows remain tied.
    """
    with_time = df.withColumn("event_time", event_time(F.col("timeStamp")))
    order = [F.col("event_time").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in tie_break or []]]
    return number_rows(with_time, order, ["imo"], name, max_groups=max_vessels, partitions=partitions)


TRAIL_COLUMNS = ["timeStamp", "latitude", "longitude", "navigationalStatus", "speed", "course"]


def vessel_trail(history: DataFrame, imo: int | None = None, eps: float = SAME_SPOT_DEGREES,
                 partitions: int | None = None) -> DataFrame:
    """Trail points of every vessel, or of one, numbered newest first.

    A single vessel is selected before anything else, so the filter reaches
    the scan. Points with equal instants are ordered by their time text,
    position, status, speed and course.
    """
    if imo is not None:
        history = history.where(F.col("imo") == F.lit(imo))
    points, vessels = _trail_points(history, eps)
    return newest_first(points.select("imo", *TRAIL_COLUMNS), tie_break=TRAIL_COLUMNS, max_vessels=vessels,
                        partitions=partitions)
