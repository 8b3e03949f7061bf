"""Fleet API responses to the message topic, and topic records to bronze rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.messages import decode_messages, stamp_ingest
from tidewater.operators.snapshots import encode_messages, explode_snapshots, message_columns, publishable
from tidewater.plans.silver import PUBLISHABLE_ELEMENTS_SQL, snapshot_messages
from tidewater.session import read_table, run_dir, scan_partitions, spread
from tidewater.sources.files import read_messages, write_messages

TOPIC = "fleet-positions"


def _successful_elements(spark: SparkSession, folder: str) -> DataFrame:
    snapshots = spread(read_table(spark, folder, "api_snapshots").where(F.col("http_status") == 200))
    return explode_snapshots(snapshots)


def _snapshot_splits(spark: SparkSession, folder: str) -> int:
    return scan_partitions(read_table(spark, folder, "api_snapshots"))


def snapshot_explode(spark: SparkSession, folder: str) -> DataFrame:
    """One row per element of every landed response that is a JSON array, all statuses."""
    return explode_snapshots(spread(read_table(spark, folder, "api_snapshots")))


def valid_imo_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Vessel objects of successful responses that the producer would publish."""
    return publishable(_successful_elements(spark, folder))


def keyed_json_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Publishable objects as messages: UTF-8 key (the imo as text) and value (the object's JSON)."""
    return encode_messages(message_columns(publishable(_successful_elements(spark, folder))))


def snapshot_publish(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publishes every snapshot's messages to the topic folder, snapshot by snapshot.

    Returns the messages as the topic folder holds them, with text key and value.
    """
    target = target or run_dir(spark, "topic")
    write_messages(encode_messages(snapshot_messages(spark, folder)), target, TOPIC,
                   partitions=_snapshot_splits(spark, folder))
    text = [F.decode(name, "UTF-8").alias(name) for name in ("key", "value")]
    return spark.read.parquet(target).select("snapshot_id", "element_index", *text)


def keyed_message_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the keyed messages to a topic-shaped folder and reads them back unchanged."""
    target = run_dir(spark, "topic")
    write_messages(encode_messages(snapshot_messages(spark, folder)), target, TOPIC,
                   partitions=_snapshot_splits(spark, folder))
    return read_messages(spark, target, TOPIC)


def bronze_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Message bytes to text, topic metadata dropped."""
    return decode_messages(read_table(spark, folder, "vessel_messages"))


def ingest_timestamp(spark: SparkSession, folder: str, clock: dt.datetime | None = None) -> DataFrame:
    """Decoded messages stamped with the ingest time (``clock`` or the current time)."""
    return stamp_ingest(decode_messages(read_table(spark, folder, "vessel_messages")), clock)


SNAPSHOT_EXPLODE_SQL = """
SELECT snapshot_id, CAST(e.element_index - 1 AS INTEGER) AS element_index, CAST(e.element AS VARCHAR) AS element
FROM api_snapshots,
     LATERAL (SELECT unnest(json_extract(body, '$[*]')) AS element,
                     generate_subscripts(json_extract(body, '$[*]'), 1) AS element_index) e
WHERE json_valid(body) AND json_type(body) = 'ARRAY'
"""

VALID_IMO_FILTER_SQL = f"""
WITH {PUBLISHABLE_ELEMENTS_SQL.replace("WHERE json_valid(body)", "WHERE http_status = 200 AND json_valid(body)")}
SELECT snapshot_id, CAST(element_index AS INTEGER) AS element_index, element FROM publishable
"""

BRONZE_DECODE_SQL = """
SELECT decode(key) AS key, decode(value) AS value FROM vessel_messages
"""

KEYED_JSON_ENCODE_SQL = f"""
WITH {PUBLISHABLE_ELEMENTS_SQL.replace("WHERE json_valid(body)", "WHERE http_status = 200 AND json_valid(body)")}
SELECT snapshot_id, CAST(element_index AS INTEGER) AS element_index, encode(imo_text) AS key, encode(element) AS value
FROM publishable
"""

SNAPSHOT_PUBLISH_SQL = f"""
WITH {PUBLISHABLE_ELEMENTS_SQL.replace("WHERE json_valid(body)", "WHERE http_status = 200 AND json_valid(body)")}
SELECT snapshot_id, CAST(element_index AS INTEGER) AS element_index, imo_text AS key, element AS value
FROM publishable
"""

KEYED_MESSAGE_SINK_SQL = f"""
WITH {PUBLISHABLE_ELEMENTS_SQL.replace("WHERE json_valid(body)", "WHERE http_status = 200 AND json_valid(body)")}
SELECT encode(imo_text) AS key, encode(element) AS value FROM publishable
"""
