import json

from tidewater.operators.messages import decode_messages, stamp_ingest
from tidewater.operators.snapshots import encode_messages, explode_snapshots, message_columns, publishable


def snapshots(spark, bodies):
    return spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "snapshot_id long, body string")


def test_explode_only_json_arrays(spark):
    # made-up response bodies: arrays, an empty array, an error object, an HTML error page, no body
    bodies = [
        '[{"imo": 1}, {"imo": 1}, {"x": 2}]',
        "[]",
        '{"error": "rate limit exceeded", "status": 429}',
        "<html><body>Service unavailable</body></html>",
        None,
        '[\n  {"imo": 5,\n   "vesselName": "Å"}\n]',
    ]
    rows = explode_snapshots(snapshots(spark, bodies)).collect()
    got = [(r["snapshot_id"], r["element_index"], json.loads(r["element"])) for r in rows]
    assert got == [(0, 0, {"imo": 1}), (0, 1, {"imo": 1}), (0, 2, {"x": 2}), (5, 0, {"imo": 5, "vesselName": "Å"})]


def test_elements_of_any_type_are_json_text(spark):
    # made-up bodies: an array of mixed elements, text that looks like an object, and two that are not one array
    mixed = ["a", None, 5, 2.5, True, {"imo": 1}, [1, "b"], "é", '"']
    bodies = [json.dumps(mixed), json.dumps(['{"imo": 1}', {"imo": 2}]), '[{"imo": 9}] trailing', '[{"imo": 9}], [{"imo": 8}]']
    rows = explode_snapshots(snapshots(spark, bodies)).collect()
    assert [json.loads(r["element"]) for r in rows] == [*mixed, '{"imo": 1}', {"imo": 2}]
    assert [r["element_index"] for r in rows] == [*range(len(mixed)), 0, 1]


def test_explode_keeps_non_finite_numbers_and_nan_strings(spark):
    # made-up element with non-finite number tokens and look-alike text
    body = '[{"imo": 1, "position": {"course": NaN, "speed": "NaN"}, "d": -Infinity, "n": "a: NaN, b"}]'
    element = explode_snapshots(snapshots(spark, [body])).first()["element"]
    assert '"course":NaN' in element and '"speed":"NaN"' in element and '"d":-Infinity' in element
    assert '"n":"a: NaN, b"' in element


def test_non_finite_numbers_in_arrays_and_as_elements(spark):
    # made-up bodies
    body = '[{"imo": 1, "track": [NaN, 2,-Infinity], "n": "[NaN,\\"NaN"}, NaN, "NaN", -5]'
    rows = [r["element"] for r in explode_snapshots(snapshots(spark, [body])).collect()]
    assert rows == ['{"imo":1,"track":[NaN,2,-Infinity],"n":"[NaN,\\"NaN"}', "NaN", '"NaN"', "-5"]
    many = "[" + ",".join(['{"name": "a long body", "x": [1, NaN]}'] * 20_000) + "]"
    elements = explode_snapshots(snapshots(spark, [many]))
    assert elements.where("element like '%[1,NaN]%'").count() == 20_000


def test_publishable_truthiness(spark):
    objs = ['{"imo": 7}', '{"imo": "7"}', '{"imo": 0}', '{"imo": 0.0}', '{"imo": ""}', '{"imo": null}', '{"x": 1}',
            '{"imo": false}', '{"imo": true}', '{"imo": 4000314.0}', '{"imo": 12345678901}', '{"imo": "0"}', "5",
            '{"imo": "false"}', '{"imo": 1, "position": {"course": NaN}}']
    body = "[" + ", ".join(objs) + "]"
    kept = publishable(explode_snapshots(snapshots(spark, [body])))
    got = [r["element_index"] for r in kept.collect()]
    assert got == [0, 1, 8, 9, 10, 11, 13, 14]
    keys = [r["key"] for r in message_columns(kept).collect()]
    assert keys == ["7", "7", "true", "4000314.0", "12345678901", "0", "false", "1"]


def test_encode_and_decode_round_trip(spark):
    body = '[{"imo": 7, "vesselName": "Åsa"}]'
    messages = encode_messages(message_columns(publishable(explode_snapshots(snapshots(spark, [body])))))
    row = messages.first()
    assert bytes(row["key"]) == b"7"
    assert json.loads(bytes(row["value"]).decode("utf-8")) == {"imo": 7, "vesselName": "Åsa"}
    decoded = decode_messages(messages).first()
    assert decoded["key"] == "7" and json.loads(decoded["value"])["vesselName"] == "Åsa"


def test_ingest_clock(spark):
    import datetime as dt

    df = spark.createDataFrame([(b"1", b"{}"), (b"2", b"{}")], "key binary, value binary")
    clock = dt.datetime(2026, 3, 2, 12, 0, 0)
    stamped = stamp_ingest(decode_messages(df), clock).collect()
    assert {r["createdAt"] for r in stamped} == {clock}
    now = stamp_ingest(decode_messages(df)).collect()
    assert len({r["createdAt"] for r in now}) == 1 and now[0]["createdAt"] is not None
