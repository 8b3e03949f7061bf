"""Port matching: candidate ports within a degree box and the nearest of them.

A plain cross join of reports with ports tests every pair. Here ports are
copied into the grid cells around them instead: with cells as wide as the box,
every port within the box of a report lies in the report's own cell or one of
its eight neighbours, so each port is stored under nine cells and a report
looks up exactly one cell. The cell table holds one row per cell with the
array of its ports, which keeps the join one-to-one on the report side:

* reports are never multiplied by the join and never regrouped, so exact
  copies stay copies and a vessel or a busy harbour holding a large share of
  the reports cannot pile up in one task;
* the cell table is broadcast when a bounded count of ports proves it small,
  and otherwise joined by a shuffle on the cell key, where adaptive execution
  splits hot cells.

With ``wrap`` the longitude cells have equal widths that divide 360 degrees,
numbered modulo their count, so boxes wrap across longitude 180.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.geo import haversine_km, in_box
from tidewater.session import spread_null_key

PORT_FIELDS = ["port_latitude", "port_longitude", "city", "current_country"]
PAIR_COLUMNS = ["imo", "latitude", "longitude", "timeStamp", *PORT_FIELDS]
MAX_BROADCAST_PORTS = 200_000


def _lon_cells(degrees: float, wrap: bool) -> tuple[float, int | None]:
    if not wrap:
        return degrees, None
    n = int(math.floor(360.0 / degrees))
    if n < 3:
        raise ValueError("wrap needs at least three longitude cells (degrees <= 120)")
    return 360.0 / n, n


def _cell_of(lat: Column, lon: Column, degrees: float, wrap: bool) -> tuple[Column, Column]:
    width, n = _lon_cells(degrees, wrap)
    cell_lat = F.floor(lat / F.lit(degrees))
    if n is None:
        cell_lon = F.floor(lon / F.lit(width))
    else:
        cell_lon = F.pmod(F.floor((lon + 180.0) / F.lit(width)), F.lit(n))
    return cell_lat, cell_lon


def port_cells(ports_dim: DataFrame, degrees: float = 1.0, wrap: bool = False) -> DataFrame:
    """One row per grid cell with the ports of that cell and its eight neighbours.

    Ports missing a coordinate, or with a NaN one, can never be in a box and
    are left out.
    """
    width, n = _lon_cells(degrees, wrap)
    lat, lon = F.col("port_latitude"), F.col("port_longitude")
    usable = ports_dim.where(lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon))
    base_lat, base_lon = _cell_of(lat, lon, degrees, wrap)
    neighbours = []
    for di in (-1, 0, 1):
        for dj in (-1, 0, 1):
            clon = base_lon + dj if n is None else F.pmod(base_lon + dj, F.lit(n))
            neighbours.append(F.struct((base_lat + di).alias("_cell_lat"), clon.alias("_cell_lon")))
    port = F.struct(*[F.col(c) for c in PORT_FIELDS])
    return (
        usable.select(F.explode(F.array(*neighbours)).alias("_cell"), port.alias("_port"))
        .groupBy(F.col("_cell._cell_lat").alias("_cell_lat"), F.col("_cell._cell_lon").alias("_cell_lon"))
        .agg(F.collect_list("_port").alias("_ports"))
    )


def _cells_side(ports_dim: DataFrame, degrees: float, wrap: bool) -> DataFrame:
    """The cell table, marked for broadcast when the port count proves it small.

    The cell table has at most nine entries per port, so bounding the ports
    bounds what is broadcast; the check reads at most the bound plus one row.
    """
    cells = port_cells(ports_dim, degrees, wrap)
    n = ports_dim.limit(MAX_BROADCAST_PORTS + 1).count()
    if n <= MAX_BROADCAST_PORTS:
        return F.broadcast(cells)
    return cells


def with_port_candidates(reports: DataFrame, ports_dim: DataFrame, degrees: float = 1.0,
                         wrap: bool = False, eligible: Column | None = None) -> DataFrame:
    """Adds ``_candidates``: the array of ports within the box of each report.

    Reports keep their rows (left join); a report with a null coordinate, or
    not ``eligible``, gets a null array.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    cell_lat, cell_lon = _cell_of(lat, lon, degrees, wrap)
    ok = lat.isNotNull() & lon.isNotNull()
    if eligible is not None:
        ok = ok & F.coalesce(eligible, F.lit(False))
    # Reports that cannot match get sentinel cells spread over the shuffle, in
    # case the cell table is too large to broadcast.
    salted_lat = spread_null_key(F.when(ok, cell_lat), lat, lon, *[F.col(c) for c in reports.columns[:3]])
    keyed = reports.withColumn("_cell_lat", salted_lat).withColumn("_cell_lon", F.when(ok, cell_lon))
    cells = _cells_side(ports_dim, degrees, wrap)
    joined = keyed.join(cells, on=["_cell_lat", "_cell_lon"], how="left")
    candidates = F.filter(
        F.col("_ports"),
        lambda p: in_box(lat, lon, p["port_latitude"], p["port_longitude"], degrees, wrap),
    )
    return joined.withColumn("_candidates", candidates).drop("_cell_lat", "_cell_lon", "_ports")


def port_candidates(reports: DataFrame, ports_dim: DataFrame, degrees: float = 1.0,
                    wrap: bool = False) -> DataFrame:
    """Every (report, port) pair within the box; reports without a port give no row.

    Repeated reports or ports give repeated pairs. All report columns are kept
    and the port's columns are appended.
    """
    with_c = with_port_candidates(reports, ports_dim, degrees, wrap)
    cols = [c for c in with_c.columns if c != "_candidates"]
    return with_c.select(*cols, F.inline("_candidates"))


def _ranked(lat: Column, lon: Column, p: Column) -> Column:
    d = haversine_km(lat, lon, p["port_latitude"], p["port_longitude"])
    return F.struct(
        F.round(d, 6).alias("_rounded"),
        *[p[c].alias(c) for c in PORT_FIELDS],
        d.alias("distance_km"),
    )


def nearest_port(reports: DataFrame, ports_dim: DataFrame, degrees: float = 1.0, wrap: bool = False,
                 eligible: Column | None = None) -> DataFrame:
    """Adds the nearest port within the box of each report, by haversine distance.

    Appends ``port_latitude, port_longitude, city, current_country,
    distance_km``, all null for a report with no candidate, a missing
    coordinate, or not ``eligible``. Distances equal after rounding to six
    decimals are broken by the port's coordinates, then city and country.
    Every report keeps its row and its match depends on no other report.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    with_c = with_port_candidates(reports, ports_dim, degrees, wrap, eligible)
    cols = [c for c in with_c.columns if c != "_candidates"]
    # The choice is its own column: fields read from it below do not re-run the lambdas.
    best = F.array_min(F.transform(F.col("_candidates"), lambda p: _ranked(lat, lon, p)))
    chosen = with_c.select(*cols, best.alias("_best"))
    return chosen.select(
        *cols, *[F.col(f"_best.{c}").alias(c) for c in PORT_FIELDS], F.col("_best.distance_km").alias("distance_km")
    )


def closest_pair_per_group(pairs: DataFrame, group: str, carry: list[str], batch_cols: Sequence[str] = ()) -> DataFrame:
    """Per ``group`` value (null is one group) of each batch the pair with the least distance.

    ``pairs`` must hold ``latitude, longitude`` and the port columns. The
    minimum runs as a partial aggregate before the shuffle, so a group that
    holds a large share of the pairs costs one row per map task. Ties after
    rounding the distance to six decimals are broken by ``carry`` columns in
    order, then by the port columns.
    """
    d = haversine_km(F.col("latitude"), F.col("longitude"), F.col("port_latitude"), F.col("port_longitude"))
    ranked = pairs.withColumn("distance_km", d).withColumn("_rounded", F.round(d, 6))
    order = ["_rounded", *carry, *PORT_FIELDS, "distance_km"]
    key = F.struct(*[F.col(c) for c in order])
    best = ranked.groupBy(*batch_cols, group).agg(F.min(key).alias("_best"))
    return best.select(*batch_cols, group, *[F.col(f"_best.{c}").alias(c) for c in order if c != "_rounded"])
