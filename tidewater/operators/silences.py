"""News about vessels as messages arrive, and alerts for those without any.

A report is news when it is first sent. Messages may come in any order, and
one that comes late can turn out to be an earlier sending of a known report.
News is therefore kept as changes that add up: one more piece of news at one
instant, one less at another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.instants import event_time
from tidewater.operators.reports import flat_reports
from tidewater.operators.timeline import successive_pairs

HOUR = 3_600_000_000


def sent_reports(messages: DataFrame) -> DataFrame:
    """``(imo, event_time, sent_at)``: each report of ``messages (value, sent_at)`` and when it is first sent there."""
    reports = flat_reports(messages, keep=["sent_at"], require_imo=True)
    reports = reports.select("imo", event_time(F.col("timeStamp")).alias("event_time"), "sent_at")
    return reports.where(F.col("event_time").isNotNull()).groupBy("imo", "event_time").agg(F.min("sent_at").alias("sent_at"))


def news_changes(sent: DataFrame, known: DataFrame) -> DataFrame:
    """What ``sent`` changes in the news, given the ``known`` sendings of its reports, both ``(imo, event_time, sent_at)``.

    Returns ``(imo, event_time, sent_at, news)`` with ``news`` 1 for a report
    first sent then, and -1 where that was believed and is no longer true.
    """
    first = known.groupBy("imo", "event_time").agg(F.min("sent_at").alias("known_at"))
    earlier = sent.join(first, ["imo", "event_time"], "left").where(F.col("known_at").isNull() | (F.col("sent_at") < F.col("known_at")))
    one = lambda at, news: F.struct(F.col(at).alias("sent_at"), F.lit(news).alias("news"))
    changes = F.filter(F.array(one("sent_at", 1), one("known_at", -1)), lambda change: change["sent_at"].isNotNull())
    return earlier.select("imo", "event_time", F.inline(changes))


def current_alerts(log: DataFrame) -> DataFrame:
    """The alerts that stand after all changes of ``log``, open or cleared."""
    latest = log.groupBy("imo", "last_news").agg(F.max(F.struct("batch", "raised_at", "cleared_at", "withdrawn")).alias("latest"))
    return latest.where(~F.col("latest.withdrawn")).select("imo", "last_news", "latest.raised_at", "latest.cleared_at")


def alert_changes(news: DataFrame, alerts: DataFrame, since: int | None, now: int | None, hours: float) -> DataFrame:
    """``(imo, last_news, raised_at, cleared_at, withdrawn)`` of alerts to raise, clear, amend or withdraw at ``now``.

    ``news (imo, event_time)`` holds all instants with news from ``since`` on,
    ``alerts`` the current ones. The caller sees to it that silences which
    began before ``since`` are among them, and that only their end can change.
    ``since`` and ``now`` are in microseconds; without ``since`` all news counts.
    """
    span = F.lit(int(hours * HOUR))
    micros = F.unix_micros
    ended = successive_pairs(news).select("imo", F.col("before.event_time").alias("last_news"), F.col("after.event_time").alias("cleared_at"))
    per_vessel = news.groupBy("imo").agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    lasting = per_vessel.select("imo", F.col("last").alias("last_news"), F.lit(None).cast("timestamp").alias("cleared_at"))
    silent = ended.unionByName(lasting).where(F.coalesce(micros("cleared_at"), F.lit(now).cast("long")) - micros("last_news") > span)
    if since is not None:
        alerts = alerts.where(F.col("cleared_at").isNull() | (micros("cleared_at") >= since))
        reaching = alerts.where(micros("last_news") < since)
        silent = silent.unionByName(reaching.join(per_vessel, "imo", "left").select("imo", "last_news", F.col("first").alias("cleared_at")))
    old = alerts.select("imo", "last_news", F.col("cleared_at").alias("was_cleared_at"), F.lit(True).alias("known"))
    both = silent.withColumn("silent", F.lit(True)).join(old, ["imo", "last_news"], "full")
    changed = F.col("known").isNull() | F.col("silent").isNull() | ~F.col("cleared_at").eqNullSafe(F.col("was_cleared_at"))
    return both.where(changed).select("imo", "last_news", F.timestamp_micros(micros("last_news") + span).alias("raised_at"),
                                      "cleared_at", F.col("silent").isNull().alias("withdrawn"))
