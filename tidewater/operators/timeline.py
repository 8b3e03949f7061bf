"""Rows of one vessel in time order: neighbours, and the next marked moment.

A window over a whole vessel would put all its rows into one task. These
windows cover a vessel's day; what crosses midnight is taken from a table with
one row per vessel and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.geo import position
from tidewater.functions.instants import event_time, utc_date


def timed_reports(history: DataFrame) -> DataFrame:
    """Reports with a vessel number and a readable time, with ``event_time`` and ``position`` (null if unknown)."""
    known = history.where(F.col("imo").isNotNull()).withColumn("event_time", event_time(F.col("timeStamp")))
    return known.where(F.col("event_time").isNotNull()).withColumn("position", position(F.col("latitude"), F.col("longitude")))


def vessel_instants(reports: DataFrame) -> DataFrame:
    """One row per vessel and instant of ``timed_reports``, with its least known position."""
    return reports.groupBy("imo", "event_time").agg(F.min("position").alias("position"))


def successive_pairs(rows: DataFrame) -> DataFrame:
    """``(imo, before, after)`` for every two neighbours in a vessel's time order, each a struct of the other columns.

    ``rows`` holds at most one row per ``imo`` and ``event_time``.
    """
    row = F.struct("event_time", *[c for c in rows.columns if c not in ("imo", "event_time")])
    daily = rows.select("imo", utc_date(F.col("event_time")).alias("day"), row.alias("after"))
    in_day = Window.partitionBy("imo", "day").orderBy("after.event_time")
    within = daily.select("imo", F.lag("after").over(in_day).alias("before"), "after")
    days = daily.groupBy("imo", "day").agg(F.min("after").alias("first"), F.max("after").alias("last"))
    by_day = Window.partitionBy("imo").orderBy("day")
    between = days.select("imo", F.lag("last").over(by_day).alias("before"), F.col("first").alias("after"))
    return within.unionByName(between).where(F.col("before").isNotNull())


def with_next_mark(rows: DataFrame, marks: DataFrame, keys: Sequence[str], at: str) -> DataFrame:
    """Adds ``next_mark``: the earliest ``event_time`` of ``marks`` with the same ``keys``, not before ``at``."""
    moments = marks.select(*keys, F.col("event_time").alias(at), F.col("event_time").alias("_mark"), F.lit(False).alias("_asks"))
    both = rows.withColumn("_asks", F.lit(True)).unionByName(moments, allowMissingColumns=True)
    both = both.withColumn("_day", utc_date(F.col(at)))
    rest_of_day = Window.partitionBy(*keys, "_day").orderBy(at).rangeBetween(Window.currentRow, Window.unboundedFollowing)
    later_days = Window.partitionBy(*keys).orderBy("_day").rowsBetween(1, Window.unboundedFollowing)
    days = both.groupBy(*keys, "_day").agg(F.min("_mark").alias("_first"))
    days = days.select(*keys, "_day", F.min("_first").over(later_days).alias("_later"))
    same_day = both.withColumn("_same_day", F.min("_mark").over(rest_of_day)).where("_asks")
    found = same_day.join(days, [*keys, "_day"]).withColumn("next_mark", F.coalesce("_same_day", "_later"))
    return found.select(*rows.columns, "next_mark")
