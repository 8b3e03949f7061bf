import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, plan_text
from tidewater.functions.instants import utc_date
from tidewater.operators import movements
from tidewater.operators.silver import enrich_batch_compat
from tidewater.plans import streams
from tidewater.plans.silver import dimensions
from tidewater.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from tidewater.session import read_table, table_path


def history(spark, rows):
    """Rows of (imo, latitude, longitude, status, time, ETA, destination, port), made up for the test."""
    return spark.createDataFrame([(i, None, la, lo, None, None, s, t, e, d, p) for i, la, lo, s, t, e, d, p in rows], SILVER_SCHEMA)


def test_voyage_spans_days_and_sums_its_own_legs(spark):
    rows = history(spark, [
        (1, 0.0, 0.0, "Moored", "2026-01-01T10:00:00Z", None, None, "Alpha - XA"),
        (1, 0.0, 1.0, "Under way using engine", "2026-01-02T10:00:00Z", None, None, None),
        (1, 99.0, 1.5, "Under way using engine", "2026-01-03T10:00:00Z", None, None, None),
        (1, 0.0, 2.0, "At anchor", "2026-01-05T10:00:00Z", None, None, "BETA - XA"),
        (1, 0.0, 2.0, "At anchor", "2026-01-05T10:00:00Z", None, None, "beta - XA"),
        (1, 0.0, 3.0, "Moored", "2026-01-05T12:00:00Z", None, None, "Beta - XA"),
        (1, None, None, "Moored", "2026-01-06T12:00:00Z", None, None, "Alpha - XA"),
        (2, 0.0, 2.0, "Moored", "no time", None, None, "Beta - XA"),
    ])
    got = {(r.from_port, r.to_port): r.distance_km for r in movements.port_voyages(rows).collect()}
    degree = 6371 * 3.141592653589793 / 180
    assert got == {("alpha - xa", "beta - xa"): pytest.approx(2 * degree), ("beta - xa", "alpha - xa"): None}


def test_arrival_counts_from_the_statement_on(spark):
    at = lambda port, time: (1, None, None, "Moored", time, None, None, port)
    rows = history(spark, [
        at("Alpha - XA", "2026-01-01T00:00:00Z"),
        (1, None, None, None, "2026-01-02T00:00:00Z", "2026-01-04T00:00:00Z", "ALPHA", None),
        at("Alphaville - XA", "2026-01-02T12:00:00Z"),
        at("Alpha - XA", "2026-01-05T06:00:00Z"),
        at("Alpha - XA", "2026-01-05T07:00:00Z"),
        (1, None, None, None, "2026-01-06T00:00:00Z", "2026-01-07 00:00:00", "ALPHA", None),
    ])
    assert sorted((r.eta.day, r.error_hours) for r in movements.eta_accuracy(rows).collect()) == [(4, 30.0), (7, None)]


@pytest.mark.parametrize("a, b", [((10.0, 179.995), (10.0, -179.995)), ((89.995, 0.0), (89.995, 180.0)), ((0.0, 0.0), (0.0, 0.0))])
def test_encounters_know_no_borders(spark, a, b):
    rows = history(spark, [
        (2, *a, None, "2026-01-01T23:30:00Z", None, None, None),
        (1, *b, None, "2026-01-02T00:30:00Z", None, None, None),
        (3, *b, None, "2026-01-02T00:30:01Z", None, None, None),
        (3, float("nan"), b[1], None, "2026-01-01T23:30:00Z", None, None, None),
    ])
    met = movements.vessel_encounters(rows).collect()
    assert sorted((r.imo_a, r.imo_b) for r in met) == [(1, 2), (1, 3)]
    assert movements.vessel_encounters(rows, minutes=0).collect() == []


def test_encounters_join_on_cells(spark, small_folder):
    plan = plan_text(movements.vessel_encounters(read_table(spark, small_folder, "position_history")))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_open_and_closed_gaps(spark):
    rows = history(spark, [
        (1, 0.0, 0.0, None, "2026-01-01T00:00:00Z", None, None, None),
        (1, 0.0, 1.0, None, "2026-01-02T00:00:01Z", None, None, None),
        (2, 0.0, 1.0, None, "2026-01-03T00:00:01Z", None, None, None),
        (3, 0.0, 1.0, None, "2026-01-01T12:00:00Z", None, None, None),
    ])
    got = sorted((r.imo, r.is_open, r.moved_km is None) for r in movements.reporting_gaps(rows).collect())
    assert got == [(1, False, False), (3, True, True)]


def test_density_counts_vessels_and_their_days(spark):
    rows = history(spark, [
        (1, -0.1, 180.0, None, "2026-01-01T00:00:00Z", None, None, None),
        (1, -0.2, -180.0, None, "2026-01-01T23:00:00-02:00", None, None, None),
        (2, -0.2, -179.9, None, None, None, None, None),
    ])
    assert [tuple(r) for r in movements.traffic_density(rows).collect()] == [(-0.25, -180.0, 2, 2)]


def test_compatibility_stream_equals_one_batch_per_day(spark, small_folder, scratch):
    bronze = read_table(spark, small_folder, "bronze_reports").where("createdAt < '2026-03-05'")
    folder, run = os.path.join(scratch, "tables"), {"target": f"{scratch}/silver", "checkpoint": f"{scratch}/checkpoint"}
    for name in ("locations", "ports"):
        read_table(spark, small_folder, name).write.parquet(table_path(folder, name))
    # Halves of each day arrive in different runs of the stream.
    for half in (0, 1):
        part = bronze.where(F.pmod(F.xxhash64("value"), F.lit(2)) == half)
        part.write.mode("append").parquet(table_path(folder, "bronze_reports"))
        got = streams.bronze_silver_compat_stream(spark, folder, **run)
    again = streams.bronze_silver_compat_stream(spark, folder, **run)
    assert_same_rows(again.collect(), got.collect())
    days = [r[0] for r in bronze.select(utc_date(F.col("createdAt"))).distinct().collect()]
    want = []
    for day in days:
        batch = spark.createDataFrame(bronze.where(utc_date(F.col("createdAt")) == F.lit(day)).collect(), BRONZE_SCHEMA)
        want += [(day, *r) for r in enrich_batch_compat(batch, *dimensions(spark, folder)).collect()]
    assert len(days) >= 3 and want
    assert_same_rows([tuple(r)[:-1] for r in got.collect()], want)
