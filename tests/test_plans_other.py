"""Jobs whose result has no single SQL statement: orderings, exports, sinks and streams."""

import json
from collections import Counter

from pyspark.sql import functions as F

from helpers import assert_same_rows, duck
from tidewater.operators.messages import decode_messages
from tidewater.operators.silver import enrich_reports
from tidewater.operators.export import without_nan
from tidewater.plans import destinations, exports, publishing, silver, streams, views
from tidewater.schemas import SILVER_SCHEMA
from tidewater.session import read_table


def test_history_newest_first_is_a_valid_numbering(spark, odd_folder):
    rows = views.history_newest_first(spark, odd_folder).collect()
    n = read_table(spark, odd_folder, "position_history").count()
    assert sorted(r["position"] for r in rows) == list(range(1, n + 1))
    texts = [r["timeStamp"] for r in sorted(rows, key=lambda r: r["position"])]
    present = [t for t in texts if t is not None]
    assert present == sorted(present, reverse=True)
    assert all(t is None for t in texts[len(present):])


def test_trail_newest_first_is_per_vessel(spark, odd_folder):
    rows = views.trail_newest_first(spark, odd_folder).collect()
    by = {}
    for r in rows:
        by.setdefault(r["imo"], []).append(r)
    assert None not in by
    for items in by.values():
        items.sort(key=lambda r: r["point_index"])
        assert [r["point_index"] for r in items] == list(range(1, len(items) + 1))
        times = [r["event_time"] for r in items]
        known = [t for t in times if t is not None]
        assert known == sorted(known, reverse=True) and all(t is None for t in times[len(known):])


def test_vessel_trail_numbers_the_trail_points(spark, odd_folder):
    trail = views.vessel_trail(spark, odd_folder)
    points = views.trail_points(spark, odd_folder)
    assert_same_rows(trail.select("imo", "latitude", "longitude", "timeStamp").collect(),
                     points.select("imo", "latitude", "longitude", "timeStamp").collect())
    one = views.vessel_trail(spark, odd_folder, imo=views.BUSY_VESSEL)
    assert one.select("imo").distinct().collect() == [(views.BUSY_VESSEL,)]


def test_vessels_by_name_matches_unicode_order(spark, odd_folder):
    got = [r["imo"] for r in sorted(views.vessels_by_name(spark, odd_folder).collect(), key=lambda r: r["list_position"])]
    want = duck(odd_folder).execute(f"""
        WITH latest AS ({views.LATEST_PER_VESSEL_SQL})
        SELECT imo FROM latest ORDER BY lower(coalesce(vesselName, '')) COLLATE en, imo NULLS LAST""").fetchall()
    assert got == [r[0] for r in want]


def test_fleet_board_covers_the_latest_rows(spark, odd_folder):
    board = views.fleet_board(spark, odd_folder).collect()
    latest = views.latest_per_vessel(spark, odd_folder).count()
    assert len(board) == latest
    assert sorted(r["list_position"] for r in board) == list(range(1, latest + 1))
    star = views.fleet_board(spark, odd_folder, search="star").count()
    assert star == views.vessel_name_search(spark, odd_folder).count()


def test_dashboard_export_round_trips(spark, odd_folder):
    out = exports.dashboard_records_export(spark, odd_folder)
    history = read_table(spark, odd_folder, "position_history")
    h = out.where(F.col("set") == "history")
    assert_same_rows(h.select(*SILVER_SCHEMA.fieldNames()).collect(), without_nan(history).collect())
    assert sorted(r[0] for r in h.select("position").collect()) == list(range(1, history.count() + 1))
    latest = out.where(F.col("set") == "latest")
    assert latest.where(F.col("position").isNotNull()).count() == 0
    assert_same_rows(latest.select(*SILVER_SCHEMA.fieldNames()).collect(),
                     without_nan(views.latest_per_vessel(spark, odd_folder)).collect())


def test_records_export_parses_back(spark, odd_folder):
    records = exports.records_json_export(spark, odd_folder)
    parsed = records.select(F.from_json("record", SILVER_SCHEMA).alias("r")).select("r.*")
    assert_same_rows(parsed.collect(), without_nan(read_table(spark, odd_folder, "position_history")).collect())
    for r in records.collect():
        assert "NaN" not in r["record"] and list(json.loads(r["record"])) == SILVER_SCHEMA.fieldNames()


def test_messages_encode_publish_and_sink_agree(spark, odd_folder):
    encoded = publishing.keyed_json_encode(spark, odd_folder)
    elements = publishing.valid_imo_filter(spark, odd_folder)
    assert encoded.count() == elements.count()
    texts = [(r["snapshot_id"], r["element_index"], bytes(r["value"]).decode()) for r in encoded.collect()]
    assert sorted(texts) == sorted((r["snapshot_id"], r["element_index"], r["element"]) for r in elements.collect())
    sunk = publishing.keyed_message_sink(spark, odd_folder)
    assert_same_rows(sunk.collect(), encoded.select("key", "value").collect())
    published = publishing.snapshot_publish(spark, odd_folder)
    assert_same_rows(published.select(F.encode("key", "UTF-8"), F.encode("value", "UTF-8")).collect(),
                     encoded.select("key", "value").collect())


def test_stream_jobs_reproduce_their_inputs(spark, odd_folder):
    messages = read_table(spark, odd_folder, "vessel_messages")
    assert_same_rows(streams.message_stream_source(spark, odd_folder).collect(), messages.collect())
    bronze = read_table(spark, odd_folder, "bronze_reports")
    assert_same_rows(streams.bronze_stream_sink(spark, odd_folder).collect(), bronze.collect())
    ingested = streams.message_bronze_ingest(spark, odd_folder)
    assert_same_rows(ingested.select("key", "value").collect(), decode_messages(messages).collect())
    assert ingested.where(F.col("createdAt").isNull()).count() == 0


def test_chained_streams_equal_batch_enrichment(spark, odd_folder):
    got = streams.messages_to_silver_stream(spark, odd_folder)
    locodes, port_dim = silver.dimensions(spark, odd_folder)
    decoded = decode_messages(read_table(spark, odd_folder, "vessel_messages"))
    assert_same_rows(got.collect(), enrich_reports(decoded, locodes, port_dim).collect())


def test_ingest_timestamp_defaults_to_now(spark, odd_folder):
    stamped = publishing.ingest_timestamp(spark, odd_folder)
    assert stamped.select("createdAt").distinct().count() == 1
    assert stamped.where(F.col("createdAt").isNull()).count() == 0


def test_snapshots_to_bronze_lands_every_published_message(spark, odd_folder):
    landed = streams.snapshots_to_bronze(spark, odd_folder)
    published = publishing.keyed_json_encode(spark, odd_folder)
    assert_same_rows(landed.select("key", "value").collect(), decode_messages(published).collect())
    assert landed.where(F.col("createdAt").isNull()).count() == 0


def test_silver_jobs_write_to_a_given_table(spark, small_folder, scratch):
    import os

    target = f"{scratch}/silver-table"
    first = silver.bronze_silver_enrich(spark, small_folder, target=target).collect()
    files = sorted(os.listdir(target))
    again = silver.bronze_silver_enrich(spark, small_folder, target=target).collect()
    assert sorted(os.listdir(target)) == files
    assert_same_rows(first, again)
    compat = f"{scratch}/compat-table"
    one = silver.bronze_silver_enrich_compat(spark, small_folder, target=compat).count()
    two = silver.bronze_silver_enrich_compat(spark, small_folder, target=compat).count()
    assert two == 2 * one


def test_days_are_utc_in_any_session(spark, small_folder):
    profile = lambda: views.vessel_speed_profile(spark, small_folder).select("imo", "day", "reports").collect()
    rates = lambda: destinations.destination_resolution_rate(spark, small_folder).collect()
    want = profile(), rates()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = profile(), rates()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    for g, w in zip(got, want):
        assert_same_rows(g, w)
    parsed = [json.loads(r.value) for r in read_table(spark, small_folder, "bronze_reports").where("value like '{%}'").collect()]
    days = Counter((p.get("position") or {}).get("timeStamp", "")[:10] for p in parsed if type(p.get("imo")) is int and ((p.get("position") or {}).get("timeStamp") or "").endswith("Z"))
    assert all(r.reports >= days[str(r.day)] > 0 for r in want[1] if r.day)
    assert all(r.resolved <= r.with_text <= r.reports and r.resolution_rate == r.resolved / r.reports for r in want[1])
