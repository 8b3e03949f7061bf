"""Every job that has a SQL statement beside it gives the same rows as DuckDB running that SQL."""

import importlib
import inspect

import pytest

from helpers import assert_same_rows, duck

MODULES = ["destinations", "display", "exports", "movements", "ports", "publishing", "reports", "silver", "status",
           "streams", "views"]

# Jobs whose statement is shared with another job of the same result.
SHARED = {
    ("streams", "bronze_silver_stream"): ("silver", "BRONZE_SILVER_ENRICH_SQL"),
    ("streams", "stream_batch_enrich"): ("silver", "BRONZE_SILVER_ENRICH_SQL"),
    ("streams", "latest_per_vessel_stream"): ("views", "LATEST_PER_VESSEL_SQL"),
}


def pairs():
    found = []
    for name in MODULES:
        module = importlib.import_module(f"tidewater.plans.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or fname.startswith("_"):
                continue
            sql = getattr(module, f"{fname.upper()}_SQL", None)
            if isinstance(sql, str):
                found.append((name, fname, name, f"{fname.upper()}_SQL"))
    for (m, f), (sm, sql) in SHARED.items():
        found.append((m, f, sm, sql))
    return found


PAIRS = pairs()


def test_most_jobs_have_a_statement():
    assert len(PAIRS) >= 48


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("module, fname, sql_module, sql_name", PAIRS, ids=[p[1] for p in PAIRS])
def test_job_matches_sql(spark, small_folder, odd_folder, which, module, fname, sql_module, sql_name):
    folder = small_folder if which == "small" else odd_folder
    fn = getattr(importlib.import_module(f"tidewater.plans.{module}"), fname)
    sql = getattr(importlib.import_module(f"tidewater.plans.{sql_module}"), sql_name)
    got = fn(spark, folder).collect()
    want = duck(folder).execute(sql).fetchall()
    assert len(got) == len(want)
    assert_same_rows(got, want, digits=5)
