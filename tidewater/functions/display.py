"""Display text for the vessel card and list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NA = "N/A"


def heading(course: Column) -> Column:
    """Marker heading: the course, or 0 when it is null or NaN."""
    return F.when(course.isNull() | F.isnan(course), F.lit(0.0)).otherwise(course)


def missing_as_na(text: Column) -> Column:
    """'N/A' for null or empty text; anything else unchanged."""
    return F.when(text.isNull() | (text == ""), F.lit(NA)).otherwise(text)


def _missing(x: Column) -> Column:
    return x.isNull() | F.isnan(x)


def number_text(x: Column) -> Column:
    """Shortest decimal text of a double, without a trailing '.0' (12.0 -> '12') or an exponent."""
    text = (x + F.lit(0.0)).cast("string")
    plain = F.regexp_replace(x.try_cast("decimal(38,18)").cast("string"), r"\.?0+$", "")
    return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(F.regexp_replace(text, r"\.0$", ""))


def speed_text(speed: Column) -> Column:
    return F.when(_missing(speed), F.lit(NA)).otherwise(F.concat(number_text(speed), F.lit(" kts")))


def course_text(course: Column) -> Column:
    return F.when(_missing(course), F.lit(NA)).otherwise(F.concat(number_text(course), F.lit("°")))


def coordinate_text(x: Column) -> Column:
    """Coordinate with exactly six decimals."""
    return F.when(_missing(x), F.lit(NA)).otherwise(F.format_string("%.6f", x))


def port_label(city: Column, country: Column) -> Column:
    """'City - Country', skipping a null part; '' when both are null."""
    return F.concat_ws(" - ", city, country)
