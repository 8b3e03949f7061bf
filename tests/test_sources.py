import json
import os


from helpers import assert_same_rows
from tidewater.operators.export import json_records, without_nan
from tidewater.schemas import LOCATION_COLUMNS, LOCATION_SCHEMA, SILVER_SCHEMA
from tidewater.sources.files import (
    append_silver,
    read_json_records,
    read_locode_csv,
    read_messages,
    read_ports_json,
    read_silver,
    write_json_records,
    write_locode_csv,
    write_messages,
)


def test_locode_csv_keeps_quotes_commas_and_codes(spark, scratch):
    rows = [("+", "US", "001", 'A "B", C', None, None, None, None, None, None, None, "line\nbreak"),
            (None, "NA", "PTA", "Åre", "Are", "X", "AI", "1-------", "0101", None, "3220S 11139W", None),
            (None, "NA", None, ".NAMIBIA", None, None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, LOCATION_SCHEMA)
    path = os.path.join(scratch, "codes")
    write_locode_csv(df.coalesce(1), path)
    back = read_locode_csv(spark, path)
    assert back.columns == LOCATION_COLUMNS
    assert all(f.dataType.simpleString() == "string" for f in back.schema.fields)
    assert_same_rows(back.collect(), rows)


def test_locode_csv_reads_a_hand_written_file(spark, scratch):
    path = os.path.join(scratch, "list.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",".join(LOCATION_COLUMNS) + "\n")
        fh.write('+,US,001,"A ""B"", C",,,,,,,,\n')
        fh.write(",NA,PTA,Walvis Bay,,,,,,,,\n")
    got = [(r["Country"], r["Location"], r["Name"], r["Change"]) for r in read_locode_csv(spark, path).collect()]
    assert got == [("US", "001", 'A "B", C', "+"), ("NA", "PTA", "Walvis Bay", None)]


def test_ports_json_document(spark, scratch):
    path = os.path.join(scratch, "ports.json")
    doc = [{"LATITUDE": 1.5, "LONGITUDE": -2.0, "CITY": "A", "COUNTRY": "X", "HARBOR_SIZE": "L"},
           {"LATITUDE": None, "LONGITUDE": 3.0, "CITY": None, "COUNTRY": "Y", "HARBOR_SIZE": None}]
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(doc + doc[:1], fh, indent=2)
    got = read_ports_json(spark, path)
    assert got.columns == ["LATITUDE", "LONGITUDE", "CITY", "COUNTRY"]
    assert_same_rows(got.collect(), [(1.5, -2.0, "A", "X"), (None, 3.0, None, "Y"), (1.5, -2.0, "A", "X")])


def silver_rows():
    return [(1, "Åsa", 1.0, 2.0, float("nan"), None, "Moored", "t", None, "D", ""),
            (1, "Åsa", 1.0, 2.0, float("nan"), None, "Moored", "t", None, "D", ""),
            (None, None, None, None, None, None, None, None, None, None, None)]


def test_silver_append_never_overwrites(spark, scratch):
    path = os.path.join(scratch, "silver")
    df = spark.createDataFrame(silver_rows(), SILVER_SCHEMA)
    append_silver(df, path)
    append_silver(df.limit(1), path)
    back = read_silver(spark, path)
    assert back.schema == SILVER_SCHEMA
    assert_same_rows(back.collect(), silver_rows() + silver_rows()[:1])


def test_json_records_keep_nulls(spark, scratch):
    df = spark.createDataFrame(silver_rows()[1:], SILVER_SCHEMA)
    rec = json.loads(json_records(df).collect()[1]["record"])
    assert list(rec) == [f.name for f in SILVER_SCHEMA.fields] and all(v is None for v in rec.values())
    path = os.path.join(scratch, "records")
    write_json_records(df, path)
    assert_same_rows(read_json_records(spark, path, SILVER_SCHEMA).collect(), without_nan(df).collect())


def test_message_folder_round_trip(spark, scratch):
    msgs = spark.createDataFrame([(2, 0, b"7", b'{"imo": 7}'), (1, 1, b"8", "{\"n\": \"å\"}".encode()),
                                  (1, 0, b"8", b'{"imo": 8}')],
                                 "snapshot_id long, element_index int, key binary, value binary")
    path = os.path.join(scratch, "topic")
    write_messages(msgs, path, "fleet-positions")
    back = read_messages(spark, path, "fleet-positions").collect()
    assert sorted((bytes(r["key"]), bytes(r["value"])) for r in back) == sorted(
        (bytes(r["key"]), bytes(r["value"])) for r in msgs.collect())
    assert read_messages(spark, path, "other").count() == 0
