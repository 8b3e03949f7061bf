"""Telling messages that are sent again and again from those that say something new or come back later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR = 3_600_000_000


def fingerprint(key: Column, value: Column) -> Column:
    """A 128-bit name for a message's content: equal keys and values, byte for byte, have the same."""
    part = lambda text: F.coalesce(F.sha2(text.cast("binary"), 256), F.lit("null"))
    return F.md5(F.concat(part(key), part(value)).cast("binary"))


def spaced_messages(messages: DataFrame, landed: DataFrame, hours: float) -> DataFrame:
    """Those of ``messages (key, value, sent_at)`` to land beside ``landed (fingerprint, sent_at)``.

    Equal messages that land are more than ``hours`` apart, and each that is
    left out has an equal one among the landed at most that far away, before or
    after. Per stretch of ``hours`` only the first and last sending of a message
    matter, so a message sent without end costs little.
    """
    span = F.lit(int(hours * HOUR))
    sent = messages.select("key", "value", fingerprint(F.col("key"), F.col("value")).alias("fingerprint"), F.unix_micros("sent_at").alias("sent"))
    known = landed.select(F.col("fingerprint").alias("name"), F.unix_micros("sent_at").alias("at"))
    open_ones = sent.join(known, (F.col("fingerprint") == F.col("name")) & (F.abs(F.col("sent") - F.col("at")) <= span), "left_anti")
    stretches = open_ones.groupBy("key", "value", "fingerprint", F.floor(F.col("sent") / span).alias("stretch")).agg(F.min("sent").alias("first"), F.max("sent").alias("last"))
    times = stretches.groupBy("key", "value", "fingerprint").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("times"))

    def take(taken: Column, stretch: Column) -> Column:
        due = F.coalesce(F.try_element_at(taken, F.lit(-1)) + span, F.lit(-(2**63)))
        next_one = F.when(stretch["first"] > due, stretch["first"]).when(stretch["last"] > due, stretch["last"])
        return F.when(next_one.isNull(), taken).otherwise(F.array_append(taken, next_one))

    chosen = F.aggregate("times", F.array().cast("array<bigint>"), take)
    return times.select("key", "value", "fingerprint", F.explode(F.transform(chosen, F.timestamp_micros)).alias("sent_at"))
