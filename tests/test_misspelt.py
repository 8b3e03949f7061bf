"""Names found by spelling equal those of a comparison with every name."""

import random

from tidewater.operators.destinations import closest_names, respelt_locations
from tidewater.plans import destinations
from tidewater.schemas import TABLE_SCHEMAS


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_closest_names_equal_brute_force(spark):
    random.seed(12)
    word = lambda: "".join(random.choices("abé ", k=random.randint(1, 12)))
    texts, names = {word() for _ in range(120)}, {word() for _ in range(150)}
    for edits in (0, 1, 2, 3):
        got = closest_names(spark.createDataFrame([(t,) for t in texts], "text string"), spark.createDataFrame([(n,) for n in names], "name string"), edits)
        want = set()
        for t in texts:
            near = [(distance(t, n), n) for n in names]
            want |= {(t, n, d) for d, n in near if d <= edits and d == min(near)[0]}
        assert {tuple(r) for r in got.collect()} == want


def test_misspelt_texts(spark):
    columns = TABLE_SCHEMAS["locations"].fieldNames()
    row = lambda country, code, name, plain: tuple({"Country": country, "Location": code, "Name": name, "NameWoDiacritics": plain}.get(c) for c in columns)
    # made-up codes
    locations = spark.createDataFrame([row("XA", "RTM", "Rotterdam", "Rotterdam"), row("XB", "GTB", "Göteborg", "Goteborg"), row("XC", None, "Roterdan", "Roterdan")], TABLE_SCHEMAS["locations"])
    texts = ["ROTERDAN", " roterdan  > XB GTB", "GOTENBORG", "GÖTEBOR", "ROTTE", "far away " * 500, ""]
    got = respelt_locations(spark.createDataFrame([(t,) for t in texts], "destination_text string"), locations)
    found = {r.destination_text: (r.country, r.locode, r.suggested_name, r.edits) for r in got.collect()}
    none = (None,) * 4
    assert [found[t] for t in texts] == [("XA", "RTM", "Rotterdam", 2)] * 2 + [("XB", "GTB", "Göteborg", 1)] * 2 + [none] * 3


def test_job_covers_all_unknown_texts(spark, odd_folder):
    unknown = destinations.destination_suggestions(spark, odd_folder).where("matched_by is null").select("destination_text", "reports")
    got = destinations.misspelt_destinations(spark, odd_folder)
    assert sorted(map(tuple, got.select("destination_text", "reports").distinct().collect())) == sorted(map(tuple, unknown.collect()))
