import json
import math

from pyspark.sql import functions as F

from tidewater.functions.display import number_text
from tidewater.functions.instants import event_time
from tidewater.operators.board import name_search
from tidewater.operators.calls import port_calls
from tidewater.operators.export import json_records
from tidewater.operators.reports import parse_reports
from tidewater.session import SPLITS_PER_REDUCER, reducers
from tidewater.sources.files import read_locode_csv, write_locode_csv


def test_text_around_a_report_makes_it_invalid(spark):
    # Deliberately malformed messages, made up for this test.
    values = ['{"imo":1} trailing', '{"imo":1}{"imo":2}', '{"imo":1},{"imo":2}', '{"imo":4}]', '{"imo":', "5", "", None]
    bad = parse_reports(spark.createDataFrame([(v,) for v in values], "value string"))
    assert {r.imo for r in bad.collect()} == {None}
    good = parse_reports(spark.createDataFrame([(' {"imo":3,"position":{"latitude":"x","longitude":2.5}}\n',)], "value string")).first()
    assert (good.imo, good.position.latitude, good.position.longitude) == (3, None, 2.5)


def test_records_are_strict_json(spark):
    def refuse(token):
        raise ValueError(token)

    record = json_records(spark.createDataFrame([(1, math.nan)], "imo int, course double")).first()[0]
    assert json.loads(record, parse_constant=refuse) == {"imo": 1, "course": None}


def test_numbers_have_no_exponent(spark):
    values = [0.0005, 1e7, -0.0, 12.0, 0.1, 123456789.25]
    got = spark.createDataFrame([(v,) for v in values], "x double").select(number_text(F.col("x"))).collect()
    assert [r[0] for r in got] == ["0.0005", "10000000", "0", "12", "0.1", "123456789.25"]


def test_a_line_break_ends_no_time(spark):
    rows = spark.createDataFrame([("2026-03-02T10:00:00Z\n",), ("2026-03-02T10:00:00Z",)], "t string").select(event_time(F.col("t"))).collect()
    assert rows[0][0] is None and rows[1][0] is not None


def test_greek_names_match_in_any_case(spark):
    latest = spark.createDataFrame([(1, "ΟΔΟΣ"), (2, "οδος"), (3, "οδοσ"), (4, "100%")], "imo int, vesselName string")
    for text in ("ΟΔΟΣ", "οδοσ", "οδος"):
        assert {r.imo for r in name_search(latest, text).collect()} == {1, 2, 3}
    assert [r.imo for r in name_search(latest, "%").collect()] == [4]


def test_blanks_in_names_survive_csv(spark, small_folder, scratch):
    locations = spark.read.parquet(f"{small_folder}/locations.parquet").limit(1).withColumn("Name", F.lit("  A b "))
    write_locode_csv(locations, f"{scratch}/csv")
    assert read_locode_csv(spark, f"{scratch}/csv").first().Name == "  A b "


def test_reports_without_a_time_are_no_visit(spark):
    history = spark.createDataFrame([(1, None, "P"), (1, "2026-03-02T10:00:00Z", "P")], "imo int, timeStamp string, current_port string")
    assert [r.reports for r in port_calls(history).collect()] == [1]


def test_reducers_grow_slower_than_splits(spark):
    assert reducers(spark, 800_000) == 800_000 // SPLITS_PER_REDUCER
    assert reducers(spark) == int(spark.conf.get("spark.sql.shuffle.partitions"))
