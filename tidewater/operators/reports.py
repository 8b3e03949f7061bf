"""Parsing raw report JSON into typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.status import status_label
from tidewater.schemas import REPORT_SCHEMA

REPORT_FIELDS = [f.name for f in REPORT_SCHEMA.fields]
POSITION_FIELDS = ["latitude", "longitude", "course", "speed", "navigationalStatus", "timeStamp"]


def is_json_object(text: Column) -> Column:
    """True when ``text`` holds one complete JSON object (NaN and Infinity tokens allowed).

    A parse whose schema is only the corrupt-record column cannot fail on a
    field type, so a non-null corrupt record means malformed text.
    """
    check = F.from_json(text, "_corrupt_record string", {"columnNameOfCorruptRecord": "_corrupt_record"})
    return text.isNotNull() & check["_corrupt_record"].isNull()


# A number field whose value is the text of a number that isn't finite.
QUOTED_NON_FINITE = r'((?<!\\)"(?:latitude|longitude|course|speed)"\s*:\s*)"(?:NaN|[+-]?INF|[+-]?Infinity)"'


def without_quoted_numbers(value: Column) -> Column:
    """``value`` with null for quoted texts such as "NaN" in number fields, which Spark would read as numbers."""
    may_hold = value.contains('NaN"') | value.contains('INF"') | value.contains('Infinity"')
    return F.when(may_hold, F.regexp_replace(value, QUOTED_NON_FINITE, "$1null")).otherwise(value)


def with_report(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds ``_report``, the parsed report; null where the text is not one complete JSON object.

    The text is parsed once, as the only element of an array, so that anything
    after the object makes the array invalid.
    """
    value = without_quoted_numbers(F.col(value_col))
    alone = F.from_json(F.concat(F.lit("["), value, F.lit("]")), T.ArrayType(REPORT_SCHEMA))
    whole = (F.size("_parsed") == 1) & F.endswith(F.btrim(value, F.lit(" \t\r\n")), F.lit("}"))
    return df.withColumn("_parsed", alone).withColumn("_report", F.when(whole, F.get("_parsed", F.lit(0)))).drop("_parsed")


def parse_reports(df: DataFrame, value_col: str = "value", require_imo: bool = False) -> DataFrame:
    """Adds the report fields parsed permissively from ``value_col``.

    Unknown fields are ignored and names match case-sensitively; a mistyped
    field is null on its own, and text that is not one complete JSON object
    gives nulls in every field.

    With ``require_imo`` only rows whose imo parses are kept. That filter is
    applied inside a generator, where the optimizer cannot push it below the
    parse and evaluate the JSON parse a second time for it.
    """
    checked = with_report(df, value_col)
    fields = [F.col(f"_report.{f}").alias(f) for f in REPORT_FIELDS]
    keep = [F.col(c) for c in df.columns]
    if not require_imo:
        return checked.select(*keep, *fields)
    rows = F.array(F.struct(*keep, F.col("_report").alias("_report")))
    kept = F.filter(rows, lambda r: r["_report"]["imo"].isNotNull())
    return checked.select(F.inline(kept)).select(*keep, *fields)


def flatten_reports(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Lifts the position fields and renames ``etaFromAIS`` to ``ETA``.

    ``navigationalStatus`` is still the integer code; ``keep`` names extra
    input columns to carry along.
    """
    keep = keep or []
    return parsed.select(
        *[F.col(c) for c in keep],
        "imo",
        "vesselName",
        *[F.col(f"position.{f}").alias(f) for f in POSITION_FIELDS],
        "destinationFromAIS",
        F.col("etaFromAIS").alias("ETA"),
        "destination",
    )


def flat_reports(df: DataFrame, value_col: str = "value", keep: list[str] | None = None,
                 require_imo: bool = False) -> DataFrame:
    """Parse and flatten in one step."""
    return flatten_reports(parse_reports(df, value_col, require_imo), keep)


def decode_status(flat: DataFrame) -> DataFrame:
    """Keeps the raw code as ``status_code`` and turns ``navigationalStatus`` into its label."""
    return flat.withColumn("status_code", F.col("navigationalStatus")).withColumn(
        "navigationalStatus", status_label(F.col("status_code"))
    )
