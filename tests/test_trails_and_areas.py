"""Simplified trails, implausible positions, areas, port codes and silence alerts against plain Python versions."""

import datetime as dt
import itertools
import math
import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from tidewater.functions.geo import distances_km
from tidewater.operators.areas import area_visits, in_ring
from tidewater.operators.plausible import chain_places, chain_verdicts, implausible_positions
from tidewater.operators.port_codes import port_codes
from tidewater.operators.simplify import simplified_trails
from tidewater.plans import movements, streams
from tidewater.schemas import LOCATION_COLUMNS, LOCATION_SCHEMA, PORT_SCHEMA, SILVER_SCHEMA
from tidewater.session import read_table, table_path

START = dt.datetime(2026, 3, 2)


def history(spark, rows):
    """Silver rows of (imo, hours after the start, latitude, longitude), made up for the test."""
    at = lambda hours: (START + dt.timedelta(hours=hours)).strftime("%Y-%m-%dT%H:%M:%SZ")
    return spark.createDataFrame([(i, None, la, lo, None, None, None, at(h), None, None, None) for i, h, la, lo in rows], SILVER_SCHEMA)


def hours(r):
    return (r.event_time - START) / dt.timedelta(hours=1)


def path_point(start, end, hour):
    share = (hour - start[0]) / (end[0] - start[0])
    turn = (end[2] - start[2] + 180) % 360 - 180
    turn = 180 if turn == -180 else turn
    return start[1] + share * (end[1] - start[1]), start[2] + share * turn


def simplify(trail, km):
    """The kept points of a trail of (hour, latitude, longitude), one cut after another."""
    kept = [trail[0], trail[-1]] if len(trail) > 1 else trail
    while True:
        cuts = []
        for start, end in zip(kept, kept[1:]):
            errors = [(-round(float(distances_km(p[1], p[2], *path_point(start, end, p[0]))), 6), p) for p in trail if start[0] < p[0] < end[0]]
            if errors and -min(errors)[0] > km:
                cuts.append(min(errors)[1])
        if not cuts:
            return kept
        kept = sorted(kept + cuts)


@pytest.mark.parametrize("most", [500_000, 12])
def test_simplified_trails(spark, most):
    random.seed(5)
    rows, lat, lon = [], {1: 0.0, 2: 60.0}, {1: 179.0, 2: 0.0}
    for hour in range(60):
        for imo in (1, 2):
            lat[imo] += random.uniform(-0.1, 0.1)
            lon[imo] = (lon[imo] + random.uniform(0, 0.3) + 180) % 360 - 180
            rows.append((imo, hour, lat[imo], lon[imo]))
    rows += [(3, 0, 5.0, 5.0), (4, 0, 1.0, 90.0), (4, 1, 1.0, -90.0), (5, 1, None, 1.0), (1, 3.5, math.nan, 0.0)] + rows[:5]
    got = simplified_trails(history(spark, rows), 8, most).collect()
    assert len({(r.imo, r.event_time) for r in got}) == len(got)
    for imo in (1, 2, 3, 4):
        trail = sorted({p[1:] for p in rows if p[0] == imo and p[2] == p[2]})
        want = simplify(trail, 8)
        assert sorted((hours(r), r.latitude, r.longitude) for r in got if r.imo == imo) == want
        assert len(trail) < 3 or 2 < len(want) < len(trail)


def brute_verdicts(points, speed):
    """Verdicts from all longest chains of points (hour, latitude, longitude), listed one by one."""
    reach = lambda a, b: a[0] < b[0] and distances_km(a[1], a[2], b[1], b[2]) <= speed * (b[0] - a[0])
    for size in range(len(points), 0, -1):
        chains = [set(c) for c in itertools.combinations(sorted(points), size) if all(reach(a, b) for a, b in zip(c, c[1:]))]
        if chains:
            in_all, in_any = set.intersection(*chains), set.union(*chains)
            return {p: "doubtful" if p in in_any else "implausible" for p in points if p not in in_all}


def test_implausible_positions(spark):
    random.seed(8)
    rows = set()
    for imo in range(1, 16):
        for _ in range(9):
            rows.add((imo, random.randrange(8) + random.choice([0, 0, 900]), random.choice([0.0, 1.0, 2.0, 40.0]), random.choice([0.0, 0.5, 179.0])))
    rows |= {(20, h, 0.0, h / 10) for h in range(50)} | {(21, 0, 1.0, 1.0), (21, 0, 2.0, 2.0), (22, 1, 1.0, 1.0)}
    got = implausible_positions(history(spark, sorted(rows) * 2)).collect()
    want = {}
    for imo in {r[0] for r in rows} - {20}:
        want |= {(imo, *p): verdict for p, verdict in brute_verdicts([r[1:] for r in rows if r[0] == imo], 60 * 1.852).items()}
    assert len(got) == len(want) > 20
    assert {(r.imo, hours(r), r.latitude, r.longitude): r.verdict for r in got} == want


def test_planted_jump_is_found_and_nothing_else():
    n = 20_000
    at, lat, lon = (np.arange(n) * 3_600_000_000, *(np.zeros(n) for _ in range(2)))
    lat[7000:7005] = 70
    verdicts = chain_verdicts(at, lat, lon, 111 / 3_600_000_000)
    assert [i for i, v in enumerate(verdicts) if v] == list(range(7000, 7005))


@pytest.mark.parametrize("step", [1, 40, 3000, 40_000])
def test_places_in_chains_of_scattered_reports(step):
    """Against a comparison of all pairs, with reports seconds to half a day apart, some at one instant, and a fast vessel."""
    rng = np.random.default_rng(step)
    n = 700
    at = np.sort(rng.integers(0, n * step, n)) * 1_000_000
    lat = np.where(np.arange(n) % 200 < 150, 10.0, 10 + np.arange(n) % 50 * step / 500).clip(-90, 90) + rng.normal(0, 0.005, n)
    lon = (179.99 + rng.normal(0, 0.02, n) + 180) % 360 - 180
    speed, want = 111 / 3_600_000_000, []
    for i in range(n):
        reached = (at[:i] < at[i]) & (distances_km(lat[:i], lon[:i], lat[i], lon[i]) <= (at[i] - at[:i]) * speed)
        want.append(max(np.array(want, int)[reached] + 1, default=0))
    assert chain_places(at, lat, lon, speed).tolist() == want


def test_time_for_chains_grows_with_the_trail():
    """A vessel that reports every two seconds, a kilometre off each time: few of its reports follow each other."""
    n = 60_000
    rng = np.random.default_rng(2)
    at, lat, lon = np.arange(n) * 2_000_000, rng.normal(0, 0.01, n), rng.normal(0, 0.01, n)
    begin = time.process_time()
    places = chain_places(at, lat, lon, 111 / 3_600_000_000)
    assert n / 50 < places.max() < n and time.process_time() - begin < 6


def test_rings_with_corners_on_a_parallel_and_across_the_meridian(spark):
    square = [(0, 170), (10, 170), (10, 200), (0, 200)]
    points = [(5.0, 175.0, True), (5.0, -170.0, True), (5.0, -150.0, False), (5.0, 160.0, False), (-1.0, 175.0, False), (11.0, 175.0, False), (None, 175.0, False)]
    df = spark.createDataFrame(points, "lat double, lon double, inside boolean")
    for ring in (square, square[::-1], [(lat, lon - 360) for lat, lon in square]):
        assert all(r.inside == r.got for r in df.withColumn("got", in_ring(F.col("lat"), F.col("lon"), ring)).collect())
    assert df.where(in_ring(F.col("lat"), F.col("lon"), [(1, 1), (1, 5)])).count() == 0


def test_area_stays(spark):
    areas = {"box": [[(0, 0), (0, 10), (10, 10), (10, 0)], [(4, 4), (4, 6), (6, 6), (6, 4)]], "wide": [[(-20, -20), (-20, 20), (20, 20), (20, -20)]]}
    rows = [(1, 0, 1.0, 1.0), (1, 1, 2.0, 2.0), (1, 30, 5.0, 5.0), (1, 31, 7.0, 7.0), (1, 32, None, None), (1, 99, 8.0, 7.0), (2, 0, 50.0, 0.0)]
    got = area_visits(history(spark, rows + rows[:2]), areas).collect()
    hour = lambda at: (at - START) / dt.timedelta(hours=1)
    assert sorted((r.area, r.imo, hour(r.entered_at), hour(r.left_at), r.positions, r.still_inside) for r in got) == [
        ("box", 1, 0, 1, 2, False), ("box", 1, 31, 99, 2, True), ("wide", 1, 0, 99, 5, True)]


def test_port_codes_prefer_the_nearest_known_place(spark):
    place = lambda country, code, name, coordinates: tuple({"Country": country, "Location": code, "Name": name, "NameWoDiacritics": name, "Coordinates": coordinates}.get(c) for c in LOCATION_COLUMNS)
    locations = spark.createDataFrame([
        place("XA", None, ".Alphaland", None), place("XA", "AAA", "Port", None), place("XA", "BBB", "PORT", "0010N 00000E"),
        place("XA", "CCC", "Port", "0000N 00010W"), place("XA", "DDD", "Far", "5000S 00000E"), place("XB", "EEE", "Port", "0000N 00000E"),
        place("XA", "FFF", "Odd", "0060N 00000E"),
    ], LOCATION_SCHEMA)
    ports = spark.createDataFrame([(0.0, 0.0, "port", "ALPHALAND"), (0.0, 0.0, "port", "ALPHALAND"), (None, 0.0, "port", "Alphaland"),
                                   (0.0, 0.0, "Far", "Alphaland"), (0.0, 0.0, "Odd", "Alphaland"), (None, None, None, None)], PORT_SCHEMA)
    got = {(r.port_latitude, r.city): (r.locode, r.distance_km and round(r.distance_km)) for r in port_codes(ports, locations).collect()}
    assert got == {(0.0, "port"): ("BBB", 19), (None, "port"): ("AAA", None), (0.0, "Far"): (None, None), (0.0, "Odd"): ("FFF", None), (None, None): (None, None)}


@pytest.mark.parametrize("order", ["timestamp", "-timestamp", "hash"])
def test_alerts_in_any_order_with_restarts_and_replays(spark, small_folder, scratch, order):
    messages = read_table(spark, small_folder, "vessel_messages")
    want = streams.stale_vessel_alerts_stream(spark, small_folder).collect()
    at = F.unix_micros("timestamp")
    low, high = messages.agg(F.min(at), F.max(at)).first()
    part = {"timestamp": (at - low) * 4 / (high - low + 1), "-timestamp": (high - at) * 4 / (high - low + 1), "hash": F.pmod(F.xxhash64("offset"), F.lit(4))}[order]
    folder, run = os.path.join(scratch, "tables"), {"target": f"{scratch}/alerts", "checkpoint": f"{scratch}/checkpoint"}
    for i in range(4):
        messages.where(F.floor(part) == i).coalesce(1).write.mode("append").parquet(table_path(folder, "vessel_messages"))
        got = streams.stale_vessel_alerts_stream(spark, folder, **run)
        if i == 1 and order == "timestamp":
            assert 0 < got.where("cleared_at is null").count()
    assert want and len(want) == got.count()
    assert_same_rows(got.collect(), want)
    # The last batch was written but not recorded as done: it comes again.
    for name in ("3", ".3.crc"):
        os.remove(f"{scratch}/checkpoint/commits/{name}")
    assert_same_rows(streams.stale_vessel_alerts_stream(spark, folder, **run).collect(), want)


def test_no_areas_give_no_visits(spark, small_folder):
    assert movements.area_visits(spark, small_folder, areas={}).collect() == []
