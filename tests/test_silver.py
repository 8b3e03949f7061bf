import json

import pytest

from helpers import plan_text
from tidewater.operators.dimensions import locode_dimension, port_dimension
from tidewater.operators.silver import enrich_batch_compat, enrich_reports
from tidewater.schemas import LOCATION_SCHEMA, SILVER_COLUMNS


def report(imo, lat, lon, code, ts="2024-01-01T00:00:00Z", dest="NA PTA", name="Aurora"):
    return json.dumps({"imo": imo, "vesselName": name,
                       "position": {"latitude": lat, "longitude": lon, "course": 1.0, "speed": 0.0,
                                    "navigationalStatus": code, "timeStamp": ts},
                       "destinationFromAIS": dest, "etaFromAIS": None, "destination": "ignored"})


@pytest.fixture
def dims(spark):
    ports = spark.createDataFrame(
        [(10.0, 20.0, "Alpha", "X"), (10.5, 20.0, "Beta", "X"), (0.0, -179.9, "Edge", "Y")],
        "LATITUDE double, LONGITUDE double, CITY string, COUNTRY string",
    )
    locations = spark.createDataFrame(
        [(None, "NA", "PTA", "Port A") + (None,) * 8, (None, "NA", "PTA", "Another A") + (None,) * 8,
         (None, "NA", None, ".NA heading") + (None,) * 8],
        LOCATION_SCHEMA,
    )
    return locode_dimension(locations), port_dimension(ports)


CASES = [
    # (lat, lon, code, compat port, documented port)
    (10.1, 20.0, 5, "Alpha - X", "Alpha - X"),
    (10.4, 20.0, 1, "Beta - X", "Beta - X"),
    (10.1, 20.0, 0, None, None),
    (10.1, 20.0, 8, "Alpha - X", None),
    (10.1, 20.0, 16, "Alpha - X", None),
    (10.1, 20.0, None, "Alpha - X", None),
    (9.0, 20.0, 5, "dropped", None),
    (None, None, 5, "dropped", None),
    (0.0, 179.9, 5, "dropped", None),
]


@pytest.mark.parametrize("lat, lon, code, compat, documented", CASES)
def test_port_rules(spark, dims, lat, lon, code, compat, documented):
    locodes, ports = dims
    values = spark.createDataFrame([(report(1, lat, lon, code),)], "value string")
    doc = enrich_reports(values, locodes, ports).collect()
    assert len(doc) == 1 and doc[0]["current_port"] == documented
    assert doc[0]["destination"] == "Another A"
    old = enrich_batch_compat(values, locodes, ports).collect()
    if compat == "dropped":
        assert old == []
    else:
        assert len(old) == 1 and old[0]["current_port"] == compat


def test_one_vessel_two_reports_in_one_batch(spark, dims):
    locodes, ports = dims
    values = spark.createDataFrame(
        [(report(1, 10.1, 20.0, 5, "2024-01-01T00:00:00Z"),), (report(1, 10.3, 20.0, 5, "2024-01-02T00:00:00Z"),)],
        "value string",
    )
    doc = sorted((r["timeStamp"], r["current_port"]) for r in enrich_reports(values, locodes, ports).collect())
    assert doc == [("2024-01-01T00:00:00Z", "Alpha - X"), ("2024-01-02T00:00:00Z", "Beta - X")]
    old = [(r["timeStamp"], r["current_port"]) for r in enrich_batch_compat(values, locodes, ports).collect()]
    assert old == [("2024-01-01T00:00:00Z", "Alpha - X")]


def test_quoted_imo_forms_one_null_vessel_in_compat_only(spark, dims):
    locodes, ports = dims
    # two made-up reports whose imo arrives quoted
    vals = [report("7", 10.1, 20.0, 5), report("8", 10.2, 20.0, 5)]
    values = spark.createDataFrame([(v,) for v in vals], "value string")
    assert enrich_reports(values, locodes, ports).count() == 0
    old = enrich_batch_compat(values, locodes, ports).collect()
    assert len(old) == 1 and old[0]["imo"] is None


def test_output_columns_and_repeats(spark, dims):
    locodes, ports = dims
    v = report(1, 10.1, 20.0, 5)
    values = spark.createDataFrame([(v,), (v,), ("not json",)], "value string")
    out = enrich_reports(values, locodes, ports)
    assert out.columns == SILVER_COLUMNS
    assert out.count() == 2


def test_enrich_plan_has_no_pair_loop_or_python(spark, small_folder):
    from tidewater.plans.silver import dimensions
    from tidewater.session import read_table

    locodes, ports = dimensions(spark, small_folder)
    bronze = read_table(spark, small_folder, "bronze_reports").select("value")
    for df in (enrich_reports(bronze, locodes, ports), enrich_batch_compat(bronze, locodes, ports)):
        plan = plan_text(df)
        for banned in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
            assert banned not in plan
        assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<value:string>" in plan_text(enrich_reports(bronze, locodes, ports))


def test_history_filters_reach_the_scan(spark, small_folder):
    from tidewater.plans import views

    plan = plan_text(views.vessel_history(spark, small_folder))
    assert "PushedFilters: [IsNotNull(imo), EqualTo(imo,9314575)]" in plan
    plan = plan_text(views.distinct_vessels(spark, small_folder))
    assert "ReadSchema: struct<imo:int>" in plan


def test_latest_aggregates_before_the_shuffle(spark, small_folder):
    from tidewater.plans import views

    plan = plan_text(views.latest_per_vessel(spark, small_folder))
    assert "partial_max" in plan and "Window" not in plan


def test_shuffle_path_when_dimensions_are_too_large(spark, small_folder, monkeypatch):
    """Beyond the broadcast bounds the joins shuffle, and the results stay the same."""
    from tidewater import session
    from tidewater.operators import ports as pm
    from tidewater.plans.silver import dimensions
    from tidewater.session import read_table

    from helpers import assert_same_rows

    locodes, ports = dimensions(spark, small_folder)
    bronze = read_table(spark, small_folder, "bronze_reports").select("value")
    want = enrich_reports(bronze, locodes, ports).collect()
    monkeypatch.setattr(session, "DEFAULT_BROADCAST_ROWS", 0)
    monkeypatch.setattr(pm, "MAX_BROADCAST_PORTS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = enrich_reports(bronze, locodes, ports)
        plan = plan_text(shuffled)
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
        assert_same_rows(shuffled.collect(), want)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
