import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.functions import display, geo, instants, status
from tidewater.functions.destination import compact_code_split, destination_codes, first_leg, leg_tokens


def one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_status_labels_cover_codes_and_unknowns(spark):
    rows = [(c,) for c in [*range(16), -1, 16, None]]
    got = one(spark, status.status_label(F.col("c")), "c int", rows)
    assert got[:16] == [status.STATUS_LABELS[c] for c in range(16)]
    assert got[16:] == [None, None, None]
    assert got[11] == got[12] == got[13] == "Reserved for future use"


@pytest.mark.parametrize(
    "label, color, group, badge",
    [
        ("Under way using engine", "#059669", "under_way", "Under way using engine"),
        ("Under way sailing", "#059669", "under_way", "Under way sailing"),
        ("At anchor", "#eab308", "at_anchor", "At anchor"),
        ("Moored", "#ea580c", "moored", "Moored"),
        ("Not under command", "#7c3aed", "other", "Not under command"),
        ("Aground", "#4b5563", "other", "Aground"),
        ("under way", "#4b5563", "other", "under way"),
        ("", "#4b5563", "other", "N/A"),
        (None, "#4b5563", "other", "N/A"),
    ],
)
def test_status_classes(spark, label, color, group, badge):
    df = spark.createDataFrame([(label,)], "s string")
    row = df.select(
        status.status_color(F.col("s")), status.status_category(F.col("s")), status.badge_label(F.col("s"))
    ).first()
    assert tuple(row) == (color, group, badge)


def test_port_visibility_rules(spark):
    rows = [(c,) for c in [0, 1, 5, 8, 16, None]]
    df = spark.createDataFrame(rows, "c int")
    got = df.select(
        status.port_shown_compat(status.status_label(F.col("c"))), status.port_shown_documented(F.col("c"))
    ).collect()
    assert [tuple(r) for r in got] == [
        (False, False), (True, True), (True, True), (True, False), (True, False), (True, False)
    ]


@pytest.mark.parametrize(
    "text, country, locode",
    [
        ("NA PTA", "NA", "PTA"),
        ("NAPTA", "NA", "PTA"),
        ("NA PTA EXTRA", "NA", "PTA"),
        ("NA PTA > NB PTB", "NA", "PTA"),
        ("NAPTA > NBPTB", "NA", "PTA"),
        ("NAPTA>NBPTB", "NAPTA>NBPTB", None),
        ("napta", "na", "pta"),
        ("NAPTA ", "NAPTA", ""),
        ("NA  PTA", "NA", ""),
        ("FOR ORDERS", "FOR", "ORDERS"),
        ("TOKYO", "TO", "KYO"),
        ("ÅBYXÖ", "ÅB", "YXÖ"),
        ("", "", None),
        (None, None, None),
    ],
)
def test_destination_codes(spark, text, country, locode):
    c, l = destination_codes(F.col("t"))
    row = spark.createDataFrame([(text,)], "t string").select(c, l).first()
    assert tuple(row) == (country, locode)


def test_first_leg_and_tokens(spark):
    rows = [("A > B > C",), ("A>B",), ("",), ("XA  KLM",), ("XAKLM ",)]
    df = spark.createDataFrame(rows, "t string")
    legs = [r[0] for r in df.select(first_leg(F.col("t"))).collect()]
    assert legs == ["A", "A>B", "", "XA  KLM", "XAKLM "]
    toks = [tuple(r) for r in df.select(*leg_tokens(first_leg(F.col("t")))).collect()]
    assert toks == [("A", None), ("A>B", None), ("", None), ("XA", ""), ("XAKLM", "")]
    split = [tuple(r) for r in df.select(*compact_code_split(*leg_tokens(F.col("t")))).collect()]
    assert split[1] == ("A>B", None)


@pytest.mark.parametrize(
    "a, b, km",
    [
        ((0, 0), (0, 1), 111.194927),
        ((0, 0), (1, 0), 111.194927),
        ((60, 0), (60, 1), 55.596934),
        ((0, 179.9), (0, -179.9), 22.238985),
        ((0, 0), (0, 180), 20015.086796),
        ((12.5, 40.0), (12.5, 40.0), 0.0),
    ],
)
def test_haversine_known_distances(spark, a, b, km):
    df = spark.createDataFrame([(*map(float, a), *map(float, b))], "a double, b double, c double, d double")
    got = df.select(geo.haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert got == pytest.approx(km, abs=1e-6)
    back = df.select(geo.haversine_km(F.col("c"), F.col("d"), F.col("a"), F.col("b"))).first()[0]
    assert back == pytest.approx(got, abs=1e-9)


def test_box_is_strict_and_null_fails(spark):
    rows = [(10.0, 20.0, 9.0, 20.0), (10.0, 20.0, 9.5, 20.5), (None, 20.0, 9.5, 20.0),
            (float("nan"), 20.0, 9.5, 20.0), (0.0, 179.9, 0.0, -179.9)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    plain = [r[0] for r in df.select(geo.in_box(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    wrapped = [r[0] for r in df.select(geo.in_box(F.col("a"), F.col("b"), F.col("c"), F.col("d"),
                                                   wrap=True)).collect()]
    assert plain == [False, True, None, False, False]
    assert wrapped == [False, True, None, False, True]


UTC = dt.timezone.utc


@pytest.mark.parametrize(
    "text, instant",
    [
        ("2026-03-05T10:00:00+09:00", dt.datetime(2026, 3, 5, 1, 0, tzinfo=UTC)),
        ("2026-03-05T09:00:00Z", dt.datetime(2026, 3, 5, 9, 0, tzinfo=UTC)),
        ("2026-03-05 09:00:00", dt.datetime(2026, 3, 5, 9, 0, tzinfo=UTC)),
        ("2026-03-05T09:00:00", dt.datetime(2026, 3, 5, 9, 0, tzinfo=UTC)),
        ("2026-03-05T09:00:00.123Z", dt.datetime(2026, 3, 5, 9, 0, 0, 123000, tzinfo=UTC)),
        ("2026-03-05T10:00:00.123456+02:00", dt.datetime(2026, 3, 5, 8, 0, 0, 123456, tzinfo=UTC)),
        ("2026-03-05T09:00:00-03:30", dt.datetime(2026, 3, 5, 12, 30, tzinfo=UTC)),
        ("0000-00-00T00:00:00Z", None),
        ("2026-00-05T09:00:00Z", None),
        ("2026-02-30T09:00:00Z", None),
        ("N/A", None),
        ("", None),
        (" 2026-03-05T09:00:00Z", None),
        ("2026-03-05T09:00:00.1234567Z", None),
        ("2026-03-05T09:00:00+0200", None),
        ("2026-03-05t09:00:00Z", None),
        (None, None),
    ],
)
def test_event_time(spark, text, instant):
    got = spark.createDataFrame([(text,)], "t string").select(
        F.date_format(instants.event_time(F.col("t")), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    ).first()[0]
    want = None if instant is None else instant.strftime("%Y-%m-%dT%H:%M:%S.%f")
    assert got == want


def test_display_fields(spark):
    rows = [(12.0, 90.5, 10.1, -0.5), (12.5, 0.0, -33.123456789, 179.9999999), (0.1, None, None, float("nan")),
            (None, float("nan"), 0.0, 1e-7)]
    df = spark.createDataFrame(rows, "s double, c double, lat double, lon double")
    got = [tuple(r) for r in df.select(
        display.speed_text(F.col("s")), display.course_text(F.col("c")),
        display.coordinate_text(F.col("lat")), display.coordinate_text(F.col("lon")),
        display.heading(F.col("c")),
    ).collect()]
    assert got[0] == ("12 kts", "90.5°", "10.100000", "-0.500000", 90.5)
    assert got[1] == ("12.5 kts", "0°", "-33.123457", "180.000000", 0.0)
    assert got[2] == ("0.1 kts", "N/A", "N/A", "N/A", 0.0)
    assert got[3] == ("N/A", "N/A", "0.000000", "0.000000", 0.0)


def test_missing_as_na_and_port_label(spark):
    rows = [(None, None, None), ("", "", "X"), ("  ", "A", None), ("t", None, "")]
    df = spark.createDataFrame(rows, "t string, city string, country string")
    na = [r[0] for r in df.select(display.missing_as_na(F.col("t"))).collect()]
    assert na == ["N/A", "N/A", "  ", "t"]
    labels = [r[0] for r in df.select(display.port_label(F.col("city"), F.col("country"))).collect()]
    assert labels == ["", " - X", "A", ""]


def test_spread_null_key_keeps_keys_and_spreads_nulls(spark):
    from tidewater.session import NULL_KEY_BUCKETS, spread_null_key

    rows = [(i, None if i % 2 else i) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, k long")
    got = df.select("id", "k", spread_null_key(F.col("k"), F.col("id")).alias("s")).collect()
    assert all(r["s"] == r["k"] for r in got if r["k"] is not None)
    fillers = {r["s"] for r in got if r["k"] is None}
    assert len(fillers) > 50 and all(-(1 << 62) - NULL_KEY_BUCKETS < f <= -(1 << 62) for f in fillers)
    text = spark.createDataFrame([("a",), (None,)], "t string").select(
        spread_null_key(F.col("t"), F.lit(1), sentinel="\u0000").alias("s")).collect()
    assert text[0]["s"] == "a" and text[1]["s"].startswith("\u0000")
