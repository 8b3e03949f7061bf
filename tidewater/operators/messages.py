"""Message records to bronze rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def decode_messages(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Key and value bytes decoded from UTF-8, unchanged; topic metadata dropped, but for the ``keep`` columns."""
    return messages.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"), *keep)


def stamp_ingest(decoded: DataFrame, clock: dt.datetime | None = None) -> DataFrame:
    """Adds ``createdAt``: ``clock`` when given, else the processing time of the batch."""
    created = F.lit(clock).cast("timestamp") if clock is not None else F.current_timestamp()
    return decoded.withColumn("createdAt", created)


def to_bronze(messages: DataFrame, clock: dt.datetime | None = None) -> DataFrame:
    return stamp_ingest(decode_messages(messages), clock)
