"""Streaming jobs. Each starts one query with its own checkpoint and returns it.

Triggers are parameters: ``{"availableNow": True}`` processes what is there
and stops (bounded, restartable runs), ``{"processingTime": "30 seconds"}``
runs continuously. Every sink is either a file sink, whose commit log makes
its output exactly-once across restarts, or a ``foreachBatch`` writer that
overwrites one folder per batch id, so a replayed batch replaces its own
output.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.instants import utc_date
from tidewater.operators.destinations import resolve_destinations
from tidewater.operators.latest import latest_per_vessel
from tidewater.operators.messages import decode_messages, to_bronze
from tidewater.operators.repeats import spaced_messages
from tidewater.operators.reports import flat_reports
from tidewater.operators.silences import HOUR, alert_changes, current_alerts, news_changes, sent_reports
from tidewater.operators.silver import enrich_groups_compat, enrich_reports
from tidewater.schemas import ALERT_LOG_SCHEMA, CLOCK_SCHEMA, LANDED_SCHEMA, NEWS_SCHEMA
from tidewater.sources.files import silver_batch

AVAILABLE_NOW = {"availableNow": True}


def _start(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None, fmt: str,
           name: str | None) -> StreamingQuery:
    writer = (
        stream.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start(path)


def ingest_bronze(messages: DataFrame, bronze_path: str, checkpoint: str, trigger: dict | None = None,
                  fmt: str = "parquet") -> StreamingQuery:
    """Appends every message, decoded to text and stamped with its ingest time, to bronze.

    Unpartitioned; the checkpoint keeps the consumed offsets, so a restart
    resumes where the last committed batch ended and adds no row twice.
    """
    return _start(to_bronze(messages), bronze_path, checkpoint, trigger, fmt, None)


def land_once(messages: DataFrame, bronze_path: str, checkpoint: str, hours: float = 24, trigger: dict | None = None) -> StreamingQuery:
    """Appends messages to bronze, but not those sent again within ``hours``.

    What was landed before is looked up in bronze itself: only rows of earlier
    batches from the days that a batch touches, and of these only time and
    fingerprint. So late messages are judged as surely as new ones, nothing
    remembered grows with the stream's age, and a replayed batch, which
    replaces its own folder, takes the same decisions again.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sent = decode_messages(batch, keep=["timestamp"]).withColumnRenamed("timestamp", "sent_at").persist()
        first, last = sent.agg(F.min(utc_date(F.col("sent_at"))), F.max(utc_date(F.col("sent_at")))).first()
        reader = sent.sparkSession.read.schema(LANDED_SCHEMA)
        landed = reader.parquet(bronze_path) if batch_id else sent.sparkSession.createDataFrame([], LANDED_SCHEMA)
        days = math.ceil(hours / 24)
        if first is not None:
            landed = landed.where(F.col("sent_day").between(first - dt.timedelta(days), last + dt.timedelta(days)))
        chosen = spaced_messages(sent, landed.where(F.col("batch") < batch_id), hours).withColumn("sent_day", utc_date(F.col("sent_at")))
        chosen.write.mode("overwrite").partitionBy("sent_day").parquet(f"{bronze_path}/batch={batch_id}")
        sent.unpersist()

    return (
        messages.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def alert_on_silence(messages: DataFrame, target: str, checkpoint: str, hours: float = 24, trigger: dict | None = None) -> StreamingQuery:
    """Logs an alert when nothing new has come in about a vessel for ``hours``, and its end when news arrives.

    Time is told by the messages of the whole fleet: a batch raises every alert
    that is due by its latest message. The log is ``target/alerts``; beside it
    lie the news behind it and the time each batch reached. Of the news, a batch
    reads the days it touches and the ``hours`` before them, whatever the
    stream's age, while a message that comes late or out of order still
    corrects the alerts it concerns. A replayed batch replaces its own folders
    and comes to the same changes.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def earlier(name: str, schema: T.StructType, before: int = batch_id) -> DataFrame:
            if before == 0:
                return spark.createDataFrame([], schema)
            return spark.read.schema(schema).parquet(f"{target}/{name}").where(F.col("batch") < before)

        def write(rows: DataFrame, name: str, *days: str) -> None:
            rows.write.mode("overwrite").partitionBy(*days).parquet(f"{target}/{name}/batch={batch_id}")

        sent = sent_reports(decode_messages(batch, keep=["timestamp"]).withColumnRenamed("timestamp", "sent_at")).persist()
        days = [row[0] for row in sent.select(utc_date(F.col("event_time"))).distinct().collect()]
        known = earlier("news", NEWS_SCHEMA).where(F.col("event_day").isin(days) & (F.col("news") > 0))
        changes = news_changes(sent, known.select("imo", "event_time", "sent_at"))
        changes = changes.withColumns({"sent_day": utc_date(F.col("sent_at")), "event_day": utc_date(F.col("event_time"))})
        write(changes.hint("rebalance", "sent_day", "event_day"), "news", "sent_day", "event_day")
        sent.unpersist()
        write(batch.agg(F.max("timestamp").alias("now")), "clock")

        latest = F.max(F.unix_micros("now"))
        clock, now = (earlier("clock", CLOCK_SCHEMA, before).agg(latest).first()[0] for before in (batch_id, batch_id + 1))
        news = earlier("news", NEWS_SCHEMA, batch_id + 1)
        since = None
        if clock is not None:
            changed = news.where(F.col("batch") == batch_id).agg(F.min(F.unix_micros("sent_at"))).first()[0]
            since = min(clock, clock if changed is None else changed) - int(hours * HOUR)
            first_day = dt.date(1970, 1, 1) + dt.timedelta(microseconds=since)
            news = news.where((F.col("sent_day") >= first_day) & (F.unix_micros("sent_at") >= since))
        instants = news.groupBy("imo", F.col("sent_at").alias("event_time")).agg(F.sum("news").alias("news")).where("news > 0").drop("news")
        write(alert_changes(instants, current_alerts(earlier("alerts", ALERT_LOG_SCHEMA)), since, now, hours), "alerts")

    return (
        messages.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def copy_bronze(bronze: DataFrame, bronze_path: str, checkpoint: str, trigger: dict | None = None,
                fmt: str = "parquet") -> StreamingQuery:
    """Appends raw bronze rows unchanged to a bronze table."""
    return _start(bronze.select("key", "value", "createdAt"), bronze_path, checkpoint, trigger, fmt, None)


def stream_to_table(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                    fmt: str = "parquet") -> StreamingQuery:
    """Appends a stream as it is to a table."""
    return _start(stream, path, checkpoint, trigger, fmt, None)


def enrich_to_silver(bronze: DataFrame, locodes: DataFrame, ports_dim: DataFrame, silver_path: str,
                     checkpoint: str, trigger: dict | None = None, fmt: str = "parquet",
                     spread_to: int | None = None) -> StreamingQuery:
    """The documented enrichment on a bronze stream, appended to silver.

    The enrichment is stateless (stream-static joins with the two
    dimensions), so each report's silver row depends on no other report and
    the final table is the same under any micro-batching. ``spread_to``
    round-robins each micro-batch over that many tasks before parsing, for
    sources whose batches arrive as one or two large files.

    Each batch is a folder of its own in the silver table, named by the
    query's id, which lives in the checkpoint. A replayed batch replaces only
    its own folder, and rows of other writers stay as they are.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        enriched = enrich_reports(batch.repartition(spread_to) if spread_to else batch, locodes, ports_dim)
        if fmt == "parquet":
            enriched.write.mode("overwrite").parquet(silver_batch(silver_path, f"stream-{query_id}", batch_id))
        else:
            replay_safe = {"txnAppId": query_id, "txnVersion": batch_id}
            enriched.write.format(fmt).mode("append").options(**replay_safe).save(silver_path)

    return (
        bronze.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def enrich_each_batch(bronze: DataFrame, locodes: DataFrame, ports_dim: DataFrame, out_path: str,
                      checkpoint: str, trigger: dict | None = None, fmt: str = "parquet",
                      spread_to: int | None = None) -> StreamingQuery:
    """Per micro-batch enrichment written to ``out_path/batch_id=N``, overwritten on replay."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if spread_to:
            batch = batch.repartition(spread_to)
        enriched = enrich_reports(batch, locodes, ports_dim)
        enriched.write.format(fmt).mode("overwrite").save(f"{out_path}/batch_id={batch_id}")

    return (
        bronze.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def enrich_days_compat(bronze: DataFrame, locodes: DataFrame, ports_dim: DataFrame, target: str, checkpoint: str,
                       trigger: dict | None = None, spread_to: int | None = None) -> StreamingQuery:
    """The compatibility rule on a bronze stream, with each UTC day of ``createdAt`` as a batch of its own.

    A micro-batch appends one row per day and vessel in it, in a folder that
    only a replay of the same micro-batch rewrites. A day that came in several
    micro-batches has several rows for a vessel; ``closest_per_day`` keeps the
    one that counts.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        days = batch.withColumn("batch_day", utc_date(F.col("createdAt")))
        enriched = enrich_groups_compat(days.repartition(spread_to) if spread_to else days, locodes, ports_dim, ["batch_day"])
        enriched.write.mode("overwrite").parquet(silver_batch(target, f"stream-{query_id}", batch_id))

    return (
        bronze.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def closest_per_day(appended: DataFrame) -> DataFrame:
    """The row closest to a port per ``batch_day`` and ``imo`` of what ``enrich_days_compat`` appended."""
    rest = [c for c in appended.columns if c not in ("batch_day", "imo", "distance_km")]
    best = appended.groupBy("batch_day", "imo").agg(F.min(F.struct("distance_km", *rest)).alias("best"))
    return best.select("batch_day", "imo", *[f"best.{c}" for c in rest], "best.distance_km")


def resolve_destination_stream(bronze: DataFrame, locodes: DataFrame, spread_to: int | None = None) -> DataFrame:
    """Bronze rows with their parsed destination text and its place name (stream-static left join)."""
    if spread_to:
        bronze = bronze.repartition(spread_to)
    flat = flat_reports(bronze, keep=["key"])
    resolved = resolve_destinations(flat, locodes, "destinationFromAIS", "destination_name")
    return resolved.select("key", "destinationFromAIS", "destination_name")


def latest_state(silver: DataFrame, target: str, checkpoint: str, trigger: dict | None = None,
                 fmt: str = "parquet") -> StreamingQuery:
    """Keeps each vessel's latest report up to date as silver rows arrive.

    The state holds one row per vessel (the streaming form of the same
    ``max`` aggregate as the batch view), so a late row with a smaller time
    text never replaces the held row. Each batch writes the whole state to
    ``target/batch_id=N`` (a replayed batch rewrites only its own folder);
    ``read_latest_batch`` returns the newest one.
    """

    def write_state(batch: DataFrame, batch_id: int) -> None:
        batch.write.format(fmt).mode("overwrite").save(f"{target}/batch_id={batch_id}")

    return (
        latest_per_vessel(silver).writeStream.outputMode("complete")
        .foreachBatch(write_state)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def wait_for_rows(query: StreamingQuery, seconds: float = 0.5) -> None:
    """Waits until a running query has written its first rows, or has ended."""
    while query.isActive and not any(p["numInputRows"] for p in query.recentProgress):
        query.awaitTermination(seconds)


def run_to_end(*queries: StreamingQuery, seconds: float = 1) -> None:
    """Waits for queries to finish or be stopped. If one fails, the others are stopped and its error is raised."""
    while (running := [q for q in queries if q.isActive]) and not any(q.exception() for q in queries):
        running[0].awaitTermination(seconds)
    for error in filter(None, [q.exception() for q in queries]):
        for q in queries:
            q.stop()
        raise RuntimeError(str(error))
