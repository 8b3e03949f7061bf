"""Streaming jobs over the folder's tables, each run to the end of its input.

Each job starts its query, waits for it to end, and returns the sink's content
read back as a batch. By default a job processes what is there and stops, with
its table and checkpoint in a fresh folder under the shared work folder. Given
the ``target`` and ``checkpoint`` of an earlier run, it goes on where that run
ended; with a ``trigger`` such as ``{"processingTime": "30 seconds"}`` it runs
until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.dimensions import locode_dimension
from tidewater.operators.silences import current_alerts
from tidewater.operators.snapshots import encode_messages
from tidewater.plans.destinations import LOCODE_DIMENSION_SQL
from tidewater.plans.publishing import TOPIC
from tidewater.plans.reports import PARSED_BRONZE_SQL, PARSED_VALUES_SQL
from tidewater.plans.silver import ENRICH_VALUES_SQL, dimensions, snapshot_messages
from tidewater.schemas import ALERT_LOG_SCHEMA, BRONZE_SCHEMA, DAILY_SILVER_SCHEMA, LANDED_SCHEMA, MESSAGE_SCHEMA, SILVER_SCHEMA
from tidewater.plans.views import EVENT_TIME_SQL
from tidewater.session import materialize, read_table, run_dir, scan_partitions, table_path
from tidewater.sources.files import read_latest_batch, read_silver, write_messages
from tidewater.streaming import jobs
from tidewater.streaming.sources import bronze_stream, is_single_file, message_stream, table_stream


def _spread_for(spark: SparkSession, source: str) -> int | None:
    """Parallelism to spread a single-file source over; None for folders of files."""
    return spark.sparkContext.defaultParallelism if is_single_file(spark, source) else None


def message_stream_source(spark: SparkSession, folder: str, target: str | None = None, checkpoint: str | None = None,
                          trigger: dict | None = None) -> DataFrame:
    """Every record of the message topic, from the earliest, with its metadata."""
    run = run_dir(spark, "messages")
    target, checkpoint = target or f"{run}/data", checkpoint or f"{run}/checkpoint"
    stream = message_stream(spark, table_path(folder, "vessel_messages"))
    jobs.run_to_end(jobs.stream_to_table(stream, target, checkpoint, trigger))
    return spark.read.schema(MESSAGE_SCHEMA).parquet(target)


def bronze_stream_sink(spark: SparkSession, folder: str, target: str | None = None, checkpoint: str | None = None,
                       trigger: dict | None = None) -> DataFrame:
    """Streams the bronze rows into a new unpartitioned bronze table, exactly once."""
    run = run_dir(spark, "bronze")
    target, checkpoint = target or f"{run}/data", checkpoint or f"{run}/checkpoint"
    stream = bronze_stream(spark, table_path(folder, "bronze_reports"))
    jobs.run_to_end(jobs.copy_bronze(stream, target, checkpoint, trigger))
    return spark.read.schema(BRONZE_SCHEMA).parquet(target)


def _topic(spark: SparkSession, folder: str, brokers: str | None, topic: str) -> DataFrame:
    """The records of ``topic`` at the Kafka ``brokers``, or those of the folder's message table."""
    if brokers:
        return message_stream(spark, brokers, topic, "kafka")
    return message_stream(spark, table_path(folder, "vessel_messages"))


def message_bronze_ingest(spark: SparkSession, folder: str, target: str | None = None, checkpoint: str | None = None,
                          trigger: dict | None = None, brokers: str | None = None, topic: str = TOPIC,
                          table_format: str = "parquet") -> DataFrame:
    """The topic, read from its earliest record, appended to bronze with the ingest time.

    With ``brokers``, records come from Kafka instead of the folder's message
    table; ``table_format`` may be "delta". Both need their Spark packages.
    """
    run = run_dir(spark, "ingest")
    target, checkpoint = target or f"{run}/bronze", checkpoint or f"{run}/checkpoint"
    jobs.run_to_end(jobs.ingest_bronze(_topic(spark, folder, brokers, topic), target, checkpoint, trigger, table_format))
    return spark.read.format(table_format).schema(BRONZE_SCHEMA).load(target)


def repeat_free_bronze_stream(spark: SparkSession, folder: str, target: str | None = None, checkpoint: str | None = None,
                              trigger: dict | None = None, hours: float = 24) -> DataFrame:
    """The topic landed in bronze without the reports that the feed sends again within ``hours``."""
    run = run_dir(spark, "repeat-free")
    target, checkpoint = target or f"{run}/bronze", checkpoint or f"{run}/checkpoint"
    stream = message_stream(spark, table_path(folder, "vessel_messages"))
    jobs.run_to_end(jobs.land_once(stream, target, checkpoint, hours, trigger))
    return spark.read.schema(LANDED_SCHEMA).parquet(target).select("key", "value", "sent_at")


def stale_vessel_alerts_stream(spark: SparkSession, folder: str, target: str | None = None, checkpoint: str | None = None,
                               trigger: dict | None = None, hours: float = 24) -> DataFrame:
    """Alerts for vessels about which the feed has brought nothing new for ``hours``, and when news cleared them."""
    run = run_dir(spark, "stale-vessels")
    target, checkpoint = target or f"{run}/alerts", checkpoint or f"{run}/checkpoint"
    stream = message_stream(spark, table_path(folder, "vessel_messages"))
    jobs.run_to_end(jobs.alert_on_silence(stream, target, checkpoint, hours, trigger))
    return current_alerts(spark.read.schema(ALERT_LOG_SCHEMA).parquet(f"{target}/alerts"))


def bronze_silver_stream(spark: SparkSession, folder: str, target: str | None = None, checkpoint: str | None = None,
                         trigger: dict | None = None) -> DataFrame:
    """The documented enrichment run continuously on bronze read as a stream."""
    run = run_dir(spark, "silver-stream")
    target, checkpoint = target or f"{run}/silver", checkpoint or f"{run}/checkpoint"
    locodes, ports = (materialize(d) for d in dimensions(spark, folder))
    source = table_path(folder, "bronze_reports")
    stream = bronze_stream(spark, source)
    jobs.run_to_end(jobs.enrich_to_silver(stream, locodes, ports, target, checkpoint, trigger,
                                          spread_to=_spread_for(spark, source)))
    return read_silver(spark, target)


def bronze_silver_compat_stream(spark: SparkSession, folder: str, target: str | None = None, checkpoint: str | None = None,
                                trigger: dict | None = None) -> DataFrame:
    """Silver under the compatibility rule on a running stream: per day of arrival and vessel, the report closest to any port."""
    run = run_dir(spark, "silver-compat-stream")
    target, checkpoint = target or f"{run}/silver", checkpoint or f"{run}/checkpoint"
    locodes, ports = (materialize(d) for d in dimensions(spark, folder))
    source = table_path(folder, "bronze_reports")
    jobs.run_to_end(jobs.enrich_days_compat(bronze_stream(spark, source), locodes, ports, target, checkpoint, trigger,
                                            spread_to=_spread_for(spark, source)))
    return jobs.closest_per_day(read_silver(spark, target, schema=DAILY_SILVER_SCHEMA))


def stream_batch_enrich(spark: SparkSession, folder: str, target: str | None = None, checkpoint: str | None = None,
                        trigger: dict | None = None) -> DataFrame:
    """Per micro-batch enrichment with one replay-safe output folder per batch id."""
    run = run_dir(spark, "batch-enrich")
    target, checkpoint = target or f"{run}/batches", checkpoint or f"{run}/checkpoint"
    locodes, ports = (materialize(d) for d in dimensions(spark, folder))
    source = table_path(folder, "bronze_reports")
    stream = bronze_stream(spark, source)
    jobs.run_to_end(jobs.enrich_each_batch(stream, locodes, ports, target, checkpoint, trigger,
                                           spread_to=_spread_for(spark, source)))
    return spark.read.schema(SILVER_SCHEMA).parquet(target).select(*SILVER_SCHEMA.fieldNames())


def stream_static_lookup(spark: SparkSession, folder: str, target: str | None = None, checkpoint: str | None = None,
                         trigger: dict | None = None) -> DataFrame:
    """Destination names for bronze read as a stream, joined to the static location list."""
    run = run_dir(spark, "destinations")
    target, checkpoint = target or f"{run}/data", checkpoint or f"{run}/checkpoint"
    locodes = locode_dimension(read_table(spark, folder, "locations"))
    source = table_path(folder, "bronze_reports")
    stream = jobs.resolve_destination_stream(bronze_stream(spark, source), locodes, _spread_for(spark, source))
    jobs.run_to_end(jobs.stream_to_table(stream, target, checkpoint, trigger))
    return spark.read.parquet(target).select("key", "destinationFromAIS", "destination_name")


def latest_per_vessel_stream(spark: SparkSession, folder: str, target: str | None = None, checkpoint: str | None = None,
                             trigger: dict | None = None) -> DataFrame:
    """Each vessel's latest report kept up to date as silver rows stream in."""
    run = run_dir(spark, "latest")
    target, checkpoint = target or f"{run}/latest", checkpoint or f"{run}/checkpoint"
    silver = table_stream(spark, table_path(folder, "position_history"), SILVER_SCHEMA)
    jobs.run_to_end(jobs.latest_state(silver, target, checkpoint, trigger))
    return read_latest_batch(spark, target, SILVER_SCHEMA)


def messages_to_silver_stream(spark: SparkSession, folder: str, target: str | None = None, checkpoint: str | None = None,
                              trigger: dict | None = None, brokers: str | None = None, topic: str = TOPIC,
                              table_format: str = "parquet") -> DataFrame:
    """Topic to bronze to silver as two chained streaming queries, each with its own checkpoint.

    By default the first handles what is there and ends before the second
    starts. With a ``processingTime`` trigger both run side by side until
    stopped. ``brokers``, ``topic`` and ``table_format`` are those of
    ``message_bronze_ingest``.
    """
    run = run_dir(spark, "system")
    target, checkpoint = target or f"{run}/silver", checkpoint or f"{run}/checkpoint"
    bronze_table = f"{checkpoint}/bronze-table"
    ingest = jobs.ingest_bronze(_topic(spark, folder, brokers, topic), bronze_table, f"{checkpoint}/bronze", trigger, table_format)
    jobs.wait_for_rows(ingest) if "processingTime" in (trigger or {}) else jobs.run_to_end(ingest)
    locodes, ports = (materialize(d) for d in dimensions(spark, folder))
    bronze = bronze_stream(spark, bronze_table, table_format)
    # bronze written from a single-file topic has as few files as the topic had partitions
    parts = None if brokers else _spread_for(spark, table_path(folder, "vessel_messages"))
    enrich = jobs.enrich_to_silver(bronze, locodes, ports, target, f"{checkpoint}/silver", trigger, table_format, parts)
    jobs.run_to_end(ingest, enrich)
    return read_silver(spark, target, table_format)


def snapshots_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Landed API responses to bronze: publish keyed messages to a topic folder, then ingest it as a stream.

    Publishing writes the messages of every successful response to the
    topic, snapshot by snapshot; the ingest query reads the topic from its
    earliest record with its own checkpoint and appends each message,
    decoded to text and stamped with its ingest time, to bronze.
    """
    run = run_dir(spark, "snapshots-to-bronze")
    splits = scan_partitions(read_table(spark, folder, "api_snapshots"))
    write_messages(encode_messages(snapshot_messages(spark, folder)), f"{run}/topic", TOPIC, partitions=splits)
    stream = message_stream(spark, f"{run}/topic")
    jobs.run_to_end(jobs.ingest_bronze(stream, f"{run}/bronze", f"{run}/checkpoint"))
    return spark.read.schema(BRONZE_SCHEMA).parquet(f"{run}/bronze")


MESSAGE_STREAM_SOURCE_SQL = "SELECT * FROM vessel_messages"

BRONZE_STREAM_SINK_SQL = "SELECT key, value, createdAt FROM bronze_reports"

MESSAGES_TO_SILVER_STREAM_SQL = f"""
WITH raw_values AS (SELECT decode(key) AS key, decode(value) AS value FROM vessel_messages),
{ENRICH_VALUES_SQL}
SELECT * FROM silver
"""

STREAM_STATIC_LOOKUP_SQL = f"""
WITH {PARSED_BRONZE_SQL},
dim AS ({LOCODE_DIMENSION_SQL}),
legs AS (
  SELECT key, destinationFromAIS,
         CASE WHEN strpos(destinationFromAIS, ' > ') > 0
              THEN substr(destinationFromAIS, 1, strpos(destinationFromAIS, ' > ') - 1)
              ELSE destinationFromAIS END AS first_leg
  FROM parsed
),
tok AS (
  SELECT *, string_split(first_leg, ' ')[1] AS country_token,
         CASE WHEN len(string_split(first_leg, ' ')) >= 2 THEN string_split(first_leg, ' ')[2] END AS locode_token
  FROM legs
),
coded AS (
  SELECT *,
    CASE WHEN locode_token IS NULL AND length(country_token) = 5 THEN substr(country_token, 1, 2)
         ELSE country_token END AS d_country,
    CASE WHEN locode_token IS NULL AND length(country_token) = 5 THEN substr(country_token, 3, 3)
         ELSE locode_token END AS d_locode
  FROM tok
)
SELECT c.key, c.destinationFromAIS, d.destination_name
FROM coded c LEFT JOIN dim d ON d.country = c.d_country AND d.locode = c.d_locode
"""

STALE_VESSEL_ALERTS_STREAM_SQL = f"""
WITH raw_values AS (SELECT timestamp AS key, decode(value) AS value FROM vessel_messages),
{PARSED_VALUES_SQL},
news AS (
  SELECT DISTINCT imo, sent_at FROM (
    SELECT imo, event_time, min(key) AS sent_at FROM (SELECT *, {EVENT_TIME_SQL} AS event_time FROM parsed)
    WHERE imo IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL)
),
next AS (SELECT imo, sent_at AS last_news, lead(sent_at) OVER (PARTITION BY imo ORDER BY sent_at) AS cleared_at FROM news)
SELECT imo, last_news, last_news + INTERVAL 24 HOUR AS raised_at, cleared_at FROM next
WHERE coalesce(cleared_at, (SELECT max(timestamp) FROM vessel_messages)) > last_news + INTERVAL 24 HOUR
"""
