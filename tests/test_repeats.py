"""Messages sent again within some hours land once, whatever order and batches they come in."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.operators.repeats import spaced_messages
from tidewater.plans import streams
from tidewater.schemas import LANDED_SCHEMA
from tidewater.session import read_table
from tidewater.streaming import jobs
from tidewater.streaming.sources import message_stream

DAY = dt.timedelta(hours=24)


def assert_spaced(sent, landed):
    """``landed`` is a selection of ``sent (key, value, time)`` that keeps the laws of landing once a day."""
    everything, kept = defaultdict(list), defaultdict(list)
    for key, value, at in sent:
        everything[key, value].append(at)
    for key, value, at in landed:
        kept[key, value].append(at)
    assert set(kept) == set(everything)
    for content, times in kept.items():
        times.sort()
        assert all(b - a > DAY for a, b in zip(times, times[1:])) and set(times) <= set(everything[content])
        assert all(any(abs(at - t) <= DAY for t in times) for at in everything[content])


def test_selection(spark):
    random.seed(3)
    start = dt.datetime(2026, 3, 2)
    sent = [(random.choice(["1", None]), random.choice("ab"), start + dt.timedelta(minutes=random.randrange(0, 20_000, 30))) for _ in range(300)]
    landed = spaced_messages(spark.createDataFrame(sent, "key string, value string, sent_at timestamp"), spark.createDataFrame([], LANDED_SCHEMA), 24)
    assert_spaced(sent, [(r.key, r.value, r.sent_at) for r in landed.collect()])


def test_job(spark, odd_folder):
    sent = [(bytes(r.key).decode(), bytes(r.value).decode(), r.timestamp) for r in read_table(spark, odd_folder, "vessel_messages").collect()]
    landed = [tuple(r) for r in streams.repeat_free_bronze_stream(spark, odd_folder).collect()]
    assert len(landed) < len(sent)
    assert_spaced(sent, landed)


@pytest.mark.parametrize("order", [1, -1])
def test_batches_restarts_and_replays(spark, small_folder, scratch, order):
    messages = read_table(spark, small_folder, "vessel_messages")
    part = F.ntile(4).over(Window.orderBy(F.col("timestamp").cast("double") * order))
    parted = messages.withColumn("part", part).persist()
    source, bronze, checkpoint = (os.path.join(scratch, x) for x in ("topic", "bronze", "checkpoint"))
    run = lambda: jobs.run_to_end(jobs.land_once(message_stream(spark, source, options={"maxFilesPerTrigger": "1", "recursiveFileLookup": "true"}), bronze, checkpoint))
    rows = lambda: sorted((r.key, r.value, r.sent_at) for r in spark.read.schema(LANDED_SCHEMA).parquet(bronze).collect())
    for i in (1, 2, 3, 4):
        parted.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(f"{source}/part{i}")
        if i % 2 == 0:
            run()
    sent = [(bytes(r.key).decode(), bytes(r.value).decode(), r.timestamp) for r in messages.collect()]
    before = rows()
    assert_spaced(sent, before)
    run()
    assert rows() == before
    # The last batch was written but not recorded as done: it comes again.
    last = max(os.listdir(f"{checkpoint}/commits"), key=lambda n: int(n) if n.isdigit() else -1)
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")
    run()
    assert rows() == before
    parted.unpersist()
