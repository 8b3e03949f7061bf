import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import assert_same_rows
from tidewater.operators import board, trail
from tidewater.operators.latest import latest_per_vessel
from tidewater.operators.ordering import number_rows
from tidewater.schemas import SILVER_SCHEMA

SILVER = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SILVER_SCHEMA.fields)


def silver_row(imo, name=None, lat=None, lon=None, ts=None, status=None, course=None, speed=None, port=None):
    return (imo, name, lat, lon, course, speed, status, ts, None, None, port)


def test_latest_by_text_and_by_instant_disagree_on_offsets(spark):
    rows = [silver_row(1, "a", 1.0, 1.0, "2024-01-01T01:00:00+02:00"), silver_row(1, "b", 2.0, 2.0, "2024-01-01T00:00:00Z"),
            silver_row(1, "c", 3.0, 3.0, None)]
    df = spark.createDataFrame(rows, SILVER)
    assert latest_per_vessel(df).first()["vesselName"] == "a"
    by_instant = latest_per_vessel(df, by="instant").first()
    assert by_instant["vesselName"] == "b" and by_instant["event_time"] is not None


def test_latest_nulls_last_null_group_and_order_blind(spark):
    rows = [silver_row(1, "old", ts="2024-01-01"), silver_row(1, "none", ts=None), silver_row(None, "x", ts="2024-02-01"),
            silver_row(None, "y", ts="2024-03-01"), silver_row(2, "only-null", ts=None)]
    random.Random(5).shuffle(rows)
    df = spark.createDataFrame(rows, SILVER).repartition(3)
    got = {r["imo"]: r["vesselName"] for r in latest_per_vessel(df).collect()}
    assert got == {1: "old", None: "y", 2: "only-null"}


@pytest.mark.parametrize("groups", [[], ["g"]])
def test_number_rows_matches_row_number(spark, groups):
    rnd = random.Random(11)
    # one hot group holding most rows, many small ones, a null group and tied sort keys
    rows = [(0 if rnd.random() < 0.6 else rnd.choice([None, *range(1, 30)]), rnd.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, t int, id int").repartition(7)
    numbered = number_rows(df, [F.col("t").desc_nulls_last(), F.col("id")], groups, "pos")
    w = Window.orderBy(F.col("t").desc_nulls_last(), F.col("id"))
    if groups:
        w = Window.partitionBy("g").orderBy(F.col("t").desc_nulls_last(), F.col("id"))
    want = df.withColumn("pos", F.row_number().over(w))
    assert_same_rows(numbered.select("g", "t", "id", "pos").collect(), want.select("g", "t", "id", "pos").collect())


def test_number_rows_ties_form_a_permutation(spark):
    df = spark.createDataFrame([(1, 5), (1, 5), (1, 4), (2, 5)], "g int, t int")
    got = sorted((r["g"], r["t"], r["p"]) for r in number_rows(df, [F.col("t").desc()], ["g"], "p").collect())
    assert got == [(1, 4, 3), (1, 5, 1), (1, 5, 2), (2, 5, 1)]


def test_trail_excludes_current_spot_everywhere(spark):
    a, b = (10.0, 20.0), (11.0, 21.0)
    rows = [silver_row(1, lat=a[0], lon=a[1], ts="2024-01-01T00:00:00Z"),
            silver_row(1, lat=b[0], lon=b[1], ts="2024-01-02T00:00:00Z"),
            silver_row(1, lat=a[0] + 0.000005, lon=a[1] - 0.000005, ts="2024-01-03T00:00:00Z"),
            silver_row(2, lat=a[0], lon=a[1], ts="2024-01-01T00:00:00Z"),
            silver_row(2, lat=None, lon=None, ts="2024-01-02T00:00:00Z"),
            silver_row(2, lat=b[0], lon=b[1], ts="2024-01-03T00:00:00Z"),
            silver_row(3, lat=a[0], lon=a[1], ts="2024-01-01T00:00:00Z"),
            silver_row(3, lat=b[0], lon=b[1], ts="2024-01-02T00:00:00Z"),
            silver_row(3, lat=None, lon=None, ts="2024-01-03T00:00:00Z"),
            silver_row(None, lat=5.0, lon=5.0, ts="2024-01-03T00:00:00Z")]
    df = spark.createDataFrame(rows, SILVER)
    got = sorted((r["imo"], r["latitude"]) for r in trail.trail_points(df).collect())
    assert got == [(1, 11.0), (2, 10.0), (3, 10.0), (3, 11.0)]
    counts = {(r["is_total"], r["imo"]): (r["points"], r["trail_points"]) for r in trail.trail_point_counts(df).collect()}
    assert counts == {(False, 1): (3, 1), (False, 2): (3, 1), (False, 3): (3, 2), (False, None): (1, 0),
                      (True, None): (10, 4)}
    numbered = trail.vessel_trail(df, 3).collect()
    assert sorted((r["point_index"], r["latitude"]) for r in numbered) == [(1, 11.0), (2, 10.0)]


def test_exclude_position_tolerance(spark):
    rows = [silver_row(1, lat=10.000005, lon=20.000005), silver_row(1, lat=10.00002, lon=20.0),
            silver_row(1, lat=None, lon=20.0)]
    kept = trail.exclude_position(spark.createDataFrame(rows, SILVER), 10.0, 20.0).collect()
    assert [r["latitude"] for r in kept] == [10.00002]


def test_name_search_literal_case_blind_and_latest_only(spark):
    rows = [silver_row(1, "NORDIC STAR", ts="2"), silver_row(2, "100% Pure", ts="1"), silver_row(3, None, ts="1"),
            silver_row(4, "Star Old", ts="1"), silver_row(4, "Renamed", ts="2"), silver_row(5, "a_b", ts="1")]
    latest = latest_per_vessel(spark.createDataFrame(rows, SILVER))

    def search(text):
        return sorted(r["imo"] for r in board.name_search(latest, text).collect())

    assert search("star") == [1] and search("STAR") == [1]
    assert search("") == [1, 2, 3, 4, 5]
    assert search("%") == [2] and search("_") == [5]


def test_list_order_is_locale_aware(spark):
    names = ["bravo", "åsa", "Alpha", None, "alpha", "Zulu", "ärla"]
    rows = [silver_row(i + 1, n, ts="1") for i, n in enumerate(names)]
    ordered = board.vessels_by_name(spark.createDataFrame(rows, SILVER)).collect()
    got = [r["vesselName"] for r in sorted(ordered, key=lambda r: r["list_position"])]
    assert got == [None, "Alpha", "alpha", "ärla", "åsa", "bravo", "Zulu"]


def test_fleet_board_fields(spark):
    rows = [silver_row(1, "Aurora", 10.1, 20.0, "2024-01-01T00:00:00Z", "Under way sailing", 90.5, 12.0, None),
            silver_row(2, "Nordic Star", None, None, "", None, float("nan"), None, "Port - X")]
    got = {r["imo"]: r for r in board.fleet_board(spark.createDataFrame(rows, SILVER)).collect()}
    a, n = got[1], got[2]
    assert (a["color"], a["status_label"], a["status_group"], a["heading"]) == ("#059669", "Under way sailing", "under_way", 90.5)
    assert (a["speed_text"], a["course_text"], a["latitude_text"], a["port_text"]) == ("12 kts", "90.5°", "10.100000", "N/A")
    assert (n["status_label"], n["status_group"], n["heading"], n["time_text"], n["latitude_text"]) == (
        "N/A", "other", 0.0, "N/A", "N/A")
    assert (a["list_position"], n["list_position"]) == (1, 2)


def test_port_calls_split_on_leaving_and_returning(spark):
    from tidewater.operators.calls import port_calls

    def r(imo, ts, port):
        return silver_row(imo, ts=ts, port=port)

    rows = [r(1, "2024-01-01T00:00:00Z", "A - X"), r(1, "2024-01-01T01:00:00Z", "A - X"),
            r(1, "2024-01-01T02:00:00Z", None), r(1, "2024-01-01T03:00:00Z", "A - X"),
            r(1, "2024-01-01T04:00:00Z", "B - Y"), r(1, "2024-01-01T05:00:00+02:00", "B - Y"),
            r(1, None, "B - Y"), r(2, "2024-01-01T00:00:00Z", "A - X"), r(None, "2024-01-01T00:00:00Z", "A - X")]
    got = sorted((c["imo"], c["current_port"], c["arrival_text"], c["departure_text"], c["reports"],
                  c["first_report_index"]) for c in port_calls(spark.createDataFrame(rows, SILVER)).collect())
    assert got == [
        (1, "A - X", "2024-01-01T00:00:00Z", "2024-01-01T01:00:00Z", 2, 1),
        (1, "A - X", "2024-01-01T03:00:00Z", "2024-01-01T03:00:00Z", 1, 4),
        (1, "B - Y", "2024-01-01T05:00:00+02:00", "2024-01-01T04:00:00Z", 2, 5),
        (2, "A - X", "2024-01-01T00:00:00Z", "2024-01-01T00:00:00Z", 1, 1),
    ]
