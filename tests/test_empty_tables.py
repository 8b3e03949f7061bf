"""Every job runs on a folder whose tables are all empty."""

import importlib
import inspect

import pytest

from tidewater.schemas import TABLE_SCHEMAS

MODULES = ["destinations", "display", "exports", "movements", "ports", "publishing", "reports", "silver", "status",
           "streams", "views"]


def jobs():
    found = []
    for name in MODULES:
        module = importlib.import_module(f"tidewater.plans.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            returns_frame = inspect.signature(fn).return_annotation in ("DataFrame", "'DataFrame'")
            if fn.__module__ == module.__name__ and not fname.startswith("_") and params[:2] == ["spark", "folder"] \
                    and returns_frame:
                if all(p.default is not inspect.Parameter.empty for p in list(inspect.signature(fn).parameters.values())[2:]):
                    found.append((name, fname))
    return found


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("module, fname", jobs(), ids=[j[1] for j in jobs()])
def test_job_runs_on_empty_tables(spark, empty_folder, module, fname):
    fn = getattr(importlib.import_module(f"tidewater.plans.{module}"), fname)
    rows = fn(spark, empty_folder).collect()
    if fname == "trail_point_counts":
        assert [tuple(r) for r in rows] == [(True, None, 0, 0)]
    elif fname not in ("current_port_mask", "status_decode"):
        assert rows == []
