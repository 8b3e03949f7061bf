"""Each vessel's latest report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.instants import event_time


def latest_per_vessel(df: DataFrame, by: str = "text", key: str = "imo") -> DataFrame:
    """One row per ``key`` value (null is one group): the row with the greatest time.

    ``by='text'`` compares ``timeStamp`` as text in code-point order, as the
    map view does; ``by='instant'`` compares the instant the text names and
    adds ``event_time``. Rows without a time come last. Among rows tied on the
    time, the greatest by the remaining columns in order is kept, so the
    result is deterministic and exact copies count as one.

    This is a plain ``max`` over a struct: Spark computes it as a partial
    aggregate on each map task before the shuffle, so a vessel holding a
    large share of the rows costs one row per task, and the same expression
    works as streaming state.
    """
    cols = [c for c in df.columns if c != key]
    if by == "instant":
        df = df.withColumn("event_time", event_time(F.col("timeStamp")))
        order = ["event_time", "timeStamp", *[c for c in cols if c != "timeStamp"]]
        out_cols = cols[: cols.index("timeStamp") + 1] + ["event_time"] + cols[cols.index("timeStamp") + 1 :]
    elif by == "text":
        order = ["timeStamp", *[c for c in cols if c != "timeStamp"]]
        out_cols = cols
    else:
        raise ValueError(f"unknown order {by!r}")
    best = df.groupBy(key).agg(F.max(F.struct(*[F.col(c) for c in order])).alias("_latest"))
    return best.select(key, *[F.col(f"_latest.{c}").alias(c) for c in out_cols])
