"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared work folder, and read from there.

    Cuts lineage like a checkpoint, and gives the planner the table's true
    size, so that it broadcasts the table in joins only if that is small.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
