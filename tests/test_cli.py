import pytest

from helpers import assert_same_rows
from tidewater.__main__ import find_job, main, parse_params
from tidewater.plans import views


def test_find_job_and_params():
    assert find_job("views.vessel_trail") is views.vessel_trail
    with pytest.raises(SystemExit):
        find_job("views")
    with pytest.raises(SystemExit):
        find_job("views._history_missing")
    assert parse_params(["imo=9314575", "text=star", "eps=1e-5"]) == {"imo": 9314575, "text": "star", "eps": 1e-5}


def test_cli_writes_the_job_result(spark, small_folder, scratch):
    out = f"{scratch}/trail"
    main(["views.vessel_trail", small_folder, out, "--param", "imo=9314575"])
    got = spark.read.parquet(out)
    assert_same_rows(got.collect(), views.vessel_trail(spark, small_folder, imo=9314575).collect())
    with pytest.raises(Exception):
        main(["views.vessel_trail", small_folder, out])
