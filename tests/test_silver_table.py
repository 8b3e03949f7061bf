"""The silver table keeps every row, whoever writes it, and streaming jobs resume."""

import os

import pytest
from pyspark.sql import functions as F

from tidewater.plans import silver, streams
from tidewater.schemas import TABLE_SCHEMAS
from tidewater.session import read_table
from tidewater.sources.files import append_silver, read_silver


@pytest.fixture
def growing(spark, small_folder, scratch):
    """A folder whose bronze table starts with half of the rows, and a function that adds the rest."""
    for table in ("locations", "ports", "api_snapshots"):
        read_table(spark, small_folder, table).write.parquet(f"{scratch}/in/{table}.parquet")
    bronze = read_table(spark, small_folder, "bronze_reports").withColumn("half", F.pmod(F.xxhash64("value"), F.lit(2)))
    add = lambda half: bronze.where(F.col("half") == half).drop("half").coalesce(1).write.mode("append").parquet(f"{scratch}/in/bronze_reports.parquet")
    add(0)
    return f"{scratch}/in", lambda: add(1)


def silver_rows(spark, target):
    return sorted(map(str, read_silver(spark, target).collect()))


def test_reruns_add_only_new_files_and_backfill_adds_its_own(spark, growing, small_folder, scratch):
    folder, grow = growing
    target = f"{scratch}/silver"
    silver.bronze_silver_enrich(spark, folder, target)
    half = silver_rows(spark, target)
    silver.bronze_silver_enrich(spark, folder, target)
    assert silver_rows(spark, target) == half
    grow()
    silver.bronze_silver_enrich(spark, folder, target)
    whole = silver_rows(spark, target)
    assert whole == sorted(map(str, silver.bronze_silver_enrich(spark, small_folder).collect())) and len(whole) > len(half)
    added = silver.snapshot_silver_backfill(spark, folder).count()
    for _ in range(2):
        silver.snapshot_silver_backfill(spark, folder, target)
        assert read_silver(spark, target).count() == len(whole) + added


def test_repeats_in_a_later_file_are_added(spark, growing, scratch):
    folder, _ = growing
    target, bronze = f"{scratch}/silver", f"{folder}/bronze_reports.parquet"
    before = silver.bronze_silver_enrich(spark, folder, target).count()
    read_table(spark, folder, "bronze_reports").where("get_json_object(value, '$.imo') > 0").limit(100).coalesce(1).write.parquet(f"{bronze}/more of + the same")
    assert silver.bronze_silver_enrich(spark, folder, target).count() == before + 100


def test_corrected_lookups_leave_loaded_rows_alone(spark, growing, scratch):
    folder, grow = growing
    target = f"{scratch}/silver"
    silver.bronze_silver_enrich(spark, folder, target)
    before = silver_rows(spark, target)
    renamed = read_table(spark, folder, "locations").withColumn("Name", F.concat(F.lit("New "), "Name")).toPandas()
    spark.createDataFrame(renamed, TABLE_SCHEMAS["locations"]).write.mode("overwrite").parquet(f"{folder}/locations.parquet")
    silver.bronze_silver_enrich(spark, folder, target)
    assert silver_rows(spark, target) == before
    grow()
    later = silver.bronze_silver_enrich(spark, folder, target)
    assert later.where("destination like 'New %'").count() > 0 and not set(before) - set(silver_rows(spark, target))


def test_a_changed_file_is_replaced_as_a_whole(spark, scratch, small_folder):
    for table in ("locations", "ports"):
        read_table(spark, small_folder, table).write.parquet(f"{scratch}/in/{table}.parquet")
    path, target = f"{scratch}/in/bronze_reports.parquet", f"{scratch}/silver"
    bronze = read_table(spark, small_folder, "bronze_reports").select("key", "value", "createdAt").limit(300).toPandas()
    os.makedirs(path)
    # The last change leaves no report with a vessel number.
    for rows in (bronze, bronze[:100], bronze[:100].assign(value="{}")):
        rows.to_parquet(f"{path}/day 1.parquet", coerce_timestamps="us")
        silver.bronze_silver_enrich(spark, f"{scratch}/in", target)
        assert silver_rows(spark, target) == sorted(map(str, silver.bronze_silver_enrich(spark, f"{scratch}/in").collect()))
    assert read_silver(spark, target).count() == 0


def test_a_stream_resumes_and_shares_its_table(spark, growing, small_folder, scratch):
    folder, grow = growing
    places = dict(target=f"{scratch}/silver", checkpoint=f"{scratch}/checkpoint")
    half = streams.bronze_silver_stream(spark, folder, **places).count()
    assert streams.bronze_silver_stream(spark, folder, **places).count() == half
    grow()
    whole = streams.bronze_silver_stream(spark, folder, **places)
    want = silver.bronze_silver_enrich(spark, small_folder)
    assert whole.exceptAll(want).isEmpty() and want.exceptAll(whole).isEmpty()
    rows = want.count()
    append_silver(want.limit(500), places["target"])
    assert read_silver(spark, places["target"]).count() == rows + 500
