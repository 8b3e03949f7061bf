"""JSON records for the map view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JSON_KEEP_NULLS = {"ignoreNullFields": "false"}


def without_nan(df: DataFrame) -> DataFrame:
    """``df`` with null for NaN in its number columns, as JSON has no NaN."""
    numbers = {name for name, kind in df.dtypes if kind in ("double", "float")}
    return df.select(*[F.nullif(F.col(c), F.lit(float("nan"))).alias(c) if c in numbers else F.col(c) for c in df.columns])


def json_records(df: DataFrame, name: str = "record") -> DataFrame:
    """One JSON object per row with every column as a key; null and NaN written as JSON null."""
    df = without_nan(df)
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_KEEP_NULLS).alias(name))
