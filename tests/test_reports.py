import json
import math

from pyspark.sql import functions as F

from helpers import plan_text

from tidewater.operators.reports import decode_status, flat_reports, is_json_object, parse_reports


def parse_one(spark, text, **kw):
    df = spark.createDataFrame([(text,)], "value string")
    return flat_reports(df, **kw).collect()


def test_good_report_is_flattened(spark):
    value = json.dumps({
        "imo": 9000001, "vesselName": "Aurora", "heading": 5,
        "position": {"latitude": 10.1, "longitude": 20.0, "course": 90.0, "speed": 0.0,
                     "navigationalStatus": 5, "timeStamp": "2024-01-01T00:00:00Z"},
        "destinationFromAIS": "NA PTA > NB PTB", "etaFromAIS": "2024-01-03T12:00:00Z", "destination": "ignored",
    })
    row = parse_one(spark, value)[0]
    assert tuple(row) == (9000001, "Aurora", 10.1, 20.0, 90.0, 0.0, 5, "2024-01-01T00:00:00Z", "NA PTA > NB PTB",
                          "2024-01-03T12:00:00Z", "ignored")


def test_mistyped_fields_are_null_alone(spark):
    cases = {
        '{"imo": "7", "vesselName": "A"}': (None, "A"),
        '{"imo": 4000314.0, "vesselName": "B"}': (None, "B"),
        '{"imo": 99999999999, "vesselName": "C"}': (None, "C"),
        '{"IMO": 5, "vesselName": "D"}': (None, "D"),
        '{"imo": 5, "vesselName": "\\u00e5sa"}': (5, "åsa"),
    }
    for text, want in cases.items():
        row = parse_one(spark, text)[0]
        assert (row["imo"], row["vesselName"]) == want, text
    row = parse_one(spark, '{"imo": 1, "position": {"latitude": NaN, "speed": "1.5", "course": 3}}')[0]
    assert math.isnan(row["latitude"]) and row["speed"] is None and row["course"] == 3.0


def test_not_an_object_gives_all_nulls(spark):
    # Made-up malformed payloads: cut short, not JSON, an array, a bare number.
    for text in ['{"imo": 4000041, "vesselName": "IRON", "position": {"latitude": 43.', "not json", "[1, 2]", "5",
                 None, ""]:
        row = parse_one(spark, text)[0]
        assert all(v is None for v in row), text


def test_null_position_gives_null_position_fields(spark):
    row = parse_one(spark, '{"imo": 6, "position": null, "etaFromAIS": "x"}')[0]
    assert row["imo"] == 6 and row["latitude"] is None and row["ETA"] == "x"


def test_require_imo_drops_unparsed_and_null_imo(spark):
    rows = [('{"imo": 1}',), ('{"imo": null}',), ('{"imo": "2"}',), ("bad",), ('{"imo": 3}',), ('{"imo": 3}',)]
    df = spark.createDataFrame(rows, "value string")
    got = sorted(r["imo"] for r in flat_reports(df, require_imo=True).collect())
    assert got == [1, 3, 3]
    assert plan_text(flat_reports(df, require_imo=True)).count("from_json(") == 1


def test_is_json_object(spark):
    rows = [('{"a": 1}',), ('{"a": NaN}',), ('{"a": ',), ("[]",), ("null",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "v string").select(is_json_object(F.col("v"))).collect()]
    assert got == [True, True, False, False, False, False]


def test_decode_status_keeps_code(spark):
    df = spark.createDataFrame([('{"imo": 1, "position": {"navigationalStatus": 5}}',),
                                ('{"imo": 1, "position": {"navigationalStatus": 16}}',)], "value string")
    got = [(r["status_code"], r["navigationalStatus"]) for r in decode_status(flat_reports(df)).collect()]
    assert got == [(5, "Moored"), (16, None)]


def test_parse_keeps_input_columns(spark):
    df = spark.createDataFrame([("k", '{"imo": 1}')], "key string, value string")
    assert parse_reports(df).columns[:2] == ["key", "value"]


def test_quoted_nan_is_no_number(spark):
    # made-up report
    text = r'{"imo": 1, "vesselName": "NaN", "destination": "x \"speed\": \"NaN\"", "position": {"latitude": "NaN", "longitude" : "-Infinity", "speed": "INF", "course": NaN}}'
    row = parse_one(spark, text)[0]
    assert (row["latitude"], row["longitude"], row["speed"]) == (None, None, None) and math.isnan(row["course"])
    assert (row["vesselName"], row["destination"]) == ("NaN", 'x "speed": "NaN"')
