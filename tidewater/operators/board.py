"""The fleet list: search, list order and the display fields of each vessel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import display
from tidewater.functions.status import badge_label, status_category, status_color
from tidewater.operators.latest import latest_per_vessel
from tidewater.operators.ordering import number_rows


def name_search(latest: DataFrame, text: str = "") -> DataFrame:
    """Vessels whose name contains ``text`` as a literal substring, ignoring case.

    A null name counts as ''; '%' and '_' are plain characters; an empty
    text matches every vessel. Apply it to the latest reports so a former
    name no longer matches.
    """
    name = F.collate(F.coalesce(F.col("vesselName"), F.lit("")), "UTF8_LCASE")
    return latest.where(name.contains(F.collate(F.lit(text), "UTF8_LCASE")))


def list_order() -> list[Column]:
    """Vessel list order: lower-cased name in Unicode root collation ('' first), then imo."""
    key = F.lower(F.coalesce(F.col("vesselName"), F.lit("")))
    return [F.collate(key, "UNICODE").asc(), F.col("imo").asc_nulls_last()]


def vessels_by_name(latest: DataFrame, name: str = "list_position") -> DataFrame:
    """Numbers the vessels 1, 2, ... in list order."""
    return number_rows(latest, list_order(), (), name)


def with_display_fields(df: DataFrame) -> DataFrame:
    """Adds the card and list fields derived from a silver row."""
    status = F.col("navigationalStatus")
    return df.select(
        "*",
        status_color(status).alias("color"),
        badge_label(status).alias("status_label"),
        status_category(status).alias("status_group"),
        display.heading(F.col("course")).alias("heading"),
        display.missing_as_na(F.col("timeStamp")).alias("time_text"),
        display.missing_as_na(F.col("ETA")).alias("eta_text"),
        display.missing_as_na(F.col("current_port")).alias("port_text"),
        display.missing_as_na(F.col("destination")).alias("destination_text"),
        display.speed_text(F.col("speed")).alias("speed_text"),
        display.course_text(F.col("course")).alias("course_text"),
        display.coordinate_text(F.col("latitude")).alias("latitude_text"),
        display.coordinate_text(F.col("longitude")).alias("longitude_text"),
    )


BOARD_COLUMNS = [
    "imo",
    "vesselName",
    "color",
    "status_label",
    "status_group",
    "heading",
    "time_text",
    "eta_text",
    "port_text",
    "destination_text",
    "speed_text",
    "course_text",
    "latitude_text",
    "longitude_text",
    "list_position",
]


def fleet_board(history: DataFrame, search: str = "") -> DataFrame:
    """Each vessel's latest report with display fields, filtered by name and numbered in list order."""
    latest = latest_per_vessel(history)
    kept = with_display_fields(name_search(latest, search))
    return vessels_by_name(kept).select(*BOARD_COLUMNS)
