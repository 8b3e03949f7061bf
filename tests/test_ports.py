import random

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from tidewater.functions.geo import haversine_km, in_box
from tidewater.operators import ports as pm
from tidewater.operators.dimensions import port_dimension

PORTS_SCHEMA = "LATITUDE double, LONGITUDE double, CITY string, COUNTRY string"
REPORTS_SCHEMA = "rid int, imo int, latitude double, longitude double, timeStamp string"


def brute_pairs(reports, ports_dim, wrap=False):
    box = in_box(F.col("latitude"), F.col("longitude"), F.col("port_latitude"), F.col("port_longitude"), 1.0, wrap)
    return reports.crossJoin(ports_dim.drop("port_id")).where(box)


def random_points(n, seed, wrap_edge=False):
    rnd = random.Random(seed)
    pts = []
    for i in range(n):
        if wrap_edge and i % 3 == 0:
            lon = rnd.choice([-1, 1]) * rnd.uniform(178.5, 180.0)
        else:
            lon = rnd.uniform(-20, 20)
        pts.append((rnd.uniform(-5, 5), lon))
    return pts


@pytest.mark.parametrize("wrap", [False, True])
def test_grid_join_equals_cross_join(spark, wrap):
    port_pts = random_points(80, 1, wrap_edge=True)
    ports = spark.createDataFrame(
        [(lat, lon, f"P{i % 7}", None if i % 5 == 0 else "X") for i, (lat, lon) in enumerate(port_pts)]
        + [(None, 1.0, "nowhere", "X"), (float("nan"), 1.0, "nan", "X"), port_pts and (port_pts[0][0], port_pts[0][1], "P0", None)],
        PORTS_SCHEMA,
    )
    dim = port_dimension(ports)
    rep_pts = random_points(400, 2, wrap_edge=True)
    reports = spark.createDataFrame(
        [(i, 1000 + i % 9, lat, lon, None) for i, (lat, lon) in enumerate(rep_pts)]
        + [(9001, 1, None, 3.0, None), (9002, 1, 1.0, None, None), (9003, 1, float("nan"), 0.0, None)]
        + [(9004, 1, rep_pts[5][0], rep_pts[5][1], None)] * 2,
        REPORTS_SCHEMA,
    )
    got = pm.port_candidates(reports, dim, wrap=wrap).select("rid", *pm.PORT_FIELDS)
    want = brute_pairs(reports, dim, wrap).select("rid", *pm.PORT_FIELDS)
    assert got.count() > 0
    assert_same_rows(got.collect(), want.collect())


@pytest.mark.parametrize("wrap", [False, True])
def test_nearest_port_equals_brute_force(spark, wrap):
    port_pts = random_points(60, 3, wrap_edge=True)
    ports = spark.createDataFrame(
        [(lat, lon, f"P{i}", "X") for i, (lat, lon) in enumerate(port_pts)], PORTS_SCHEMA
    )
    dim = port_dimension(ports)
    rep_pts = random_points(300, 4, wrap_edge=True)
    reports = spark.createDataFrame(
        [(i, 1, lat, lon, None) for i, (lat, lon) in enumerate(rep_pts)] + [(999, 1, None, None, None)],
        REPORTS_SCHEMA,
    )
    got = {r["rid"]: (r["city"], r["distance_km"]) for r in pm.nearest_port(reports, dim, wrap=wrap).collect()}
    pairs = brute_pairs(reports, dim, wrap).withColumn(
        "d", haversine_km(F.col("latitude"), F.col("longitude"), F.col("port_latitude"), F.col("port_longitude"))
    )
    best = {}
    for r in pairs.collect():
        if r["rid"] not in best or r["d"] < best[r["rid"]][1]:
            best[r["rid"]] = (r["city"], r["d"])
    assert len(got) == 301
    for rid, (city, d) in got.items():
        if rid in best:
            assert d == pytest.approx(best[rid][1], abs=1e-6)
        else:
            assert city is None and d is None


def fixture_ports(spark):
    ports = spark.createDataFrame(
        [(10.0, 20.0, "Alpha", "X"), (10.5, 20.0, "Beta", "X"), (0.0, -179.9, "Edge", "Y")], PORTS_SCHEMA
    )
    return port_dimension(ports)


@pytest.mark.parametrize(
    "lat, lon, label, wrap",
    [
        (10.1, 20.0, "Alpha", False),
        (10.4, 20.0, "Beta", False),
        (9.0, 20.0, None, False),
        (None, None, None, False),
        (0.0, 179.9, None, False),
        (0.0, 179.9, "Edge", True),
    ],
)
def test_nearest_port_cases(spark, lat, lon, label, wrap):
    reports = spark.createDataFrame([(1, 1, lat, lon, None)], REPORTS_SCHEMA)
    row = pm.nearest_port(reports, fixture_ports(spark), wrap=wrap).first()
    assert row["city"] == label
    assert (row["distance_km"] is None) == (label is None)


def test_wrap_needs_three_cells():
    with pytest.raises(ValueError):
        pm._lon_cells(150.0, True)


def test_equal_cells_cover_the_globe():
    width, n = pm._lon_cells(7.0, True)
    assert n == 51 and width * n == pytest.approx(360.0) and width >= 7.0


def test_closest_pair_keeps_one_pair_per_group_with_null_group(spark):
    reports = spark.createDataFrame(
        [(1, 7, 10.1, 20.0, "a"), (2, 7, 10.45, 20.0, "b"), (3, None, 10.2, 20.0, "c"), (4, None, 10.0, 20.0, "d"),
         (5, 8, 50.0, 50.0, "e")],
        REPORTS_SCHEMA,
    )
    pairs = pm.port_candidates(reports, fixture_ports(spark))
    best = pm.closest_pair_per_group(pairs, "imo", ["latitude", "longitude", "timeStamp"]).collect()
    got = {r["imo"]: (r["timeStamp"], r["city"]) for r in best}
    assert got == {7: ("b", "Beta"), None: ("d", "Alpha")}


def test_port_identity(spark):
    ports = spark.createDataFrame(
        [(1.0, 2.0, "A", None), (1.0, 2.0, None, "A"), (1.0, 2.0, "A", None), (1.0, 2.0, "A", "A")], PORTS_SCHEMA
    )
    ids = [r["port_id"] for r in port_dimension(ports).collect()]
    assert ids[0] == ids[2] and len({ids[0], ids[1], ids[3]}) == 3
