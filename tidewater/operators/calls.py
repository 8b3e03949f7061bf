"""Port calls: consecutive reports of a vessel at the same port, grouped into visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.instants import event_time
from tidewater.operators.ordering import number_rows


def _known(value):
    """The report's place in its vessel's order, only where ``value`` is known (min_by/max_by skip nulls)."""
    return F.when(value.isNotNull(), F.col("_vessel_pos"))


def port_calls(history: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per call: a maximal run of a vessel's reports, in time order, sharing one current port.

    Reports are ordered per vessel by the instant of their time text (those
    without one are left out), then by the text and the port, so reports tied
    in time are ordered the same way on every run. A run ends when the next
    report names another port or none, so leaving a port and coming back
    makes two calls. Rows with a null imo or no current port belong to no
    call. Arrival and departure are the first and last known times of the
    run (text and instant separately).

    The runs are found without a per-vessel window: the position of each
    report among all of its vessel's reports minus its position among the
    vessel's reports at the same port is constant along a run ("gaps and
    islands"). Both positions come from the range-partitioned numbering, so
    a vessel holding a large share of the rows is spread over many tasks,
    and the calls are then a grouped aggregate with partial aggregation.
    """
    reports = history.where(F.col("imo").isNotNull()).select(
        "imo", "timeStamp", F.coalesce(F.col("current_port"), F.lit("")).alias("_port"),
        F.col("current_port").isNull().alias("_no_port"), event_time(F.col("timeStamp")).alias("event_time"),
    ).where(F.col("event_time").isNotNull())
    order = [F.col("event_time").asc_nulls_last(), F.col("timeStamp").asc_nulls_last(), F.col("_no_port"),
             F.col("_port")]
    by_vessel = number_rows(reports, order, ["imo"], "_vessel_pos", partitions=partitions)
    by_port = number_rows(by_vessel, order + [F.col("_vessel_pos")], ["imo", "_port", "_no_port"], "_port_pos",
                          partitions=partitions)
    runs = by_port.where(~F.col("_no_port")).withColumn("_run", F.col("_vessel_pos") - F.col("_port_pos"))
    calls = runs.groupBy("imo", F.col("_port").alias("current_port"), "_run").agg(
        F.min("_vessel_pos").alias("_first"),
        F.min_by("timeStamp", _known(F.col("timeStamp"))).alias("arrival_text"),
        F.max_by("timeStamp", _known(F.col("timeStamp"))).alias("departure_text"),
        F.min_by("event_time", _known(F.col("event_time"))).alias("arrival_time"),
        F.max_by("event_time", _known(F.col("event_time"))).alias("departure_time"),
        F.count(F.lit(1)).alias("reports"),
    )
    return calls.select("imo", "current_port", "arrival_text", "departure_text", "arrival_time", "departure_time",
                        "reports", F.col("_first").alias("first_report_index"))
