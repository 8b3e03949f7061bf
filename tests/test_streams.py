import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from helpers import assert_same_rows
from tidewater.operators.latest import latest_per_vessel
from tidewater.operators.messages import decode_messages
from tidewater.operators.silver import enrich_reports
from tidewater.plans import streams
from tidewater.plans.silver import dimensions
from tidewater.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from tidewater.session import read_table
from tidewater.sources.files import read_latest_batch, read_silver
from tidewater.streaming import jobs
from tidewater.streaming.sources import bronze_stream, message_stream, table_stream

ONE_FILE = {"maxFilesPerTrigger": "1", "recursiveFileLookup": "true"}


def write_parts(df, root, parts):
    """Writes ``df`` as ``parts`` folders of files, each holding a disjoint share of the rows."""
    keyed = df.withColumn("_p", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(parts)))
    for i in range(parts):
        keyed.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(os.path.join(root, f"part{i}"))


def test_silver_stream_equals_batch_across_batches_and_restarts(spark, small_folder, scratch):
    bronze = read_table(spark, small_folder, "bronze_reports")
    locodes, ports = dimensions(spark, small_folder)
    src, out, ck = (os.path.join(scratch, x) for x in ("bronze", "silver", "ck"))
    first, rest = bronze.randomSplit([0.5, 0.5], seed=3)
    write_parts(first, os.path.join(src, "a"), 3)
    q = jobs.enrich_to_silver(bronze_stream(spark, src, options=ONE_FILE), locodes, ports, out, ck)
    jobs.run_to_end(q)
    assert len(q.recentProgress) >= 3
    write_parts(rest, os.path.join(src, "b"), 2)
    for _ in range(2):
        jobs.run_to_end(jobs.enrich_to_silver(bronze_stream(spark, src, options=ONE_FILE), locodes, ports, out, ck))
    want = enrich_reports(bronze.select("value"), locodes, ports)
    assert_same_rows(read_silver(spark, out).collect(), want.collect())


def test_ingest_resumes_from_checkpoint(spark, small_folder, scratch):
    messages = read_table(spark, small_folder, "vessel_messages")
    src, out, ck = (os.path.join(scratch, x) for x in ("topic", "bronze", "ck"))
    a, b = messages.randomSplit([0.4, 0.6], seed=1)
    write_parts(a, os.path.join(src, "a"), 2)
    jobs.run_to_end(jobs.ingest_bronze(message_stream(spark, src, options=ONE_FILE), out, ck))
    write_parts(b, os.path.join(src, "b"), 2)
    jobs.run_to_end(jobs.ingest_bronze(message_stream(spark, src, options=ONE_FILE), out, ck))
    jobs.run_to_end(jobs.ingest_bronze(message_stream(spark, src, options=ONE_FILE), out, ck))
    back = spark.read.schema(BRONZE_SCHEMA).parquet(out)
    assert back.where(F.col("createdAt").isNull()).count() == 0
    assert_same_rows(back.select("key", "value").collect(), decode_messages(messages).collect())


def test_per_batch_outputs_are_replay_safe(spark, small_folder, scratch):
    bronze = read_table(spark, small_folder, "bronze_reports")
    locodes, ports = dimensions(spark, small_folder)
    src, out, ck = (os.path.join(scratch, x) for x in ("bronze", "batches", "ck"))
    write_parts(bronze, src, 3)
    jobs.run_to_end(jobs.enrich_each_batch(bronze_stream(spark, src, options=ONE_FILE), locodes, ports, out, ck))
    batches = sorted(os.listdir(out))
    assert [b for b in batches if b.startswith("batch_id=")] == ["batch_id=0", "batch_id=1", "batch_id=2"]
    # The last batch was written but not recorded as done, so its writer runs again on the same rows.
    for name in ("2", ".2.crc"):
        os.remove(os.path.join(ck, "commits", name))
    files = set(os.listdir(os.path.join(out, "batch_id=2")))
    jobs.run_to_end(jobs.enrich_each_batch(bronze_stream(spark, src, options=ONE_FILE), locodes, ports, out, ck))
    assert files.isdisjoint({f for f in os.listdir(os.path.join(out, "batch_id=2")) if f.endswith(".parquet")})
    got = spark.read.schema(SILVER_SCHEMA).parquet(out).select(*SILVER_SCHEMA.fieldNames())
    assert_same_rows(got.collect(), enrich_reports(bronze.select("value"), locodes, ports).collect())


def test_latest_state_equals_batch_latest(spark, small_folder, scratch):
    history = read_table(spark, small_folder, "position_history")
    src, out, ck = (os.path.join(scratch, x) for x in ("silver", "latest", "ck"))
    write_parts(history, src, 4)
    stream = table_stream(spark, src, SILVER_SCHEMA, options=ONE_FILE)
    jobs.run_to_end(jobs.latest_state(stream, out, ck))
    jobs.run_to_end(jobs.latest_state(table_stream(spark, src, SILVER_SCHEMA, options=ONE_FILE), out, ck))
    assert len([d for d in os.listdir(out) if d.startswith("batch_id=")]) == 4
    assert_same_rows(read_latest_batch(spark, out, SILVER_SCHEMA).collect(), latest_per_vessel(history).collect())


def test_stream_static_lookup_equals_batch(spark, small_folder, scratch):
    from tidewater.operators.destinations import resolve_destinations
    from tidewater.operators.reports import flat_reports

    bronze = read_table(spark, small_folder, "bronze_reports")
    locodes, _ = dimensions(spark, small_folder)
    src, out, ck = (os.path.join(scratch, x) for x in ("bronze", "out", "ck"))
    write_parts(bronze, src, 2)
    stream = jobs.resolve_destination_stream(bronze_stream(spark, src, options=ONE_FILE), locodes)
    jobs.run_to_end(jobs.stream_to_table(stream, out, ck))
    want = resolve_destinations(flat_reports(bronze, keep=["key"]), locodes).select(
        "key", "destinationFromAIS", "destination_name")
    assert_same_rows(spark.read.parquet(out).collect(), want.collect())


def test_the_whole_chain_runs_until_stopped(spark, small_folder, scratch):
    for table in ("locations", "ports"):
        read_table(spark, small_folder, table).write.parquet(f"{scratch}/in/{table}.parquet")
    messages = read_table(spark, small_folder, "vessel_messages").withColumn("half", F.pmod(F.xxhash64("value"), F.lit(2))).persist()
    feed = lambda half: messages.where(F.col("half") == half).drop("half").coalesce(1).write.mode("append").parquet(f"{scratch}/in/vessel_messages.parquet")
    want = lambda half: enrich_reports(decode_messages(messages.where(half)), *dimensions(spark, small_folder)).count()
    target = f"{scratch}/silver"

    def wait_for(rows):
        end = time.monotonic() + 120
        while not os.path.isdir(target) or read_silver(spark, target).count() < rows:
            assert time.monotonic() < end and not done.done()
            time.sleep(0.5)

    feed(0)
    with ThreadPoolExecutor() as pool:
        done = pool.submit(streams.messages_to_silver_stream, spark, f"{scratch}/in", target, trigger={"processingTime": "1 second"})
        try:
            wait_for(want("half = 0"))
            feed(1)
            wait_for(want("true"))
        finally:
            for query in spark.streams.active:
                query.stop()
        assert done.result().count() == want("true")
    messages.unpersist()


def test_table_formats_and_brokers_reach_the_streams(spark, small_folder):
    got = streams.messages_to_silver_stream(spark, small_folder, table_format="orc")
    want = streams.messages_to_silver_stream(spark, small_folder)
    assert_same_rows(got.collect(), want.collect())
    with pytest.raises(AnalysisException, match="kafka"):
        streams.message_bronze_ingest(spark, small_folder, brokers="broker:9092")
