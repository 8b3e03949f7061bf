"""Free-text AIS destination to a (country, location) code pair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LEG_SEPARATOR = " > "


def first_leg(text: Column) -> Column:
    """Text before the first ' > ' (the whole text when there is none); nothing trimmed."""
    return F.substring_index(text, LEG_SEPARATOR, 1)


def leg_tokens(leg: Column) -> tuple[Column, Column]:
    """First and second pieces of ``leg`` split at single spaces.

    The second piece is null when the leg has no space; two spaces in a row
    give an empty piece. Further pieces are ignored.
    """
    parts = F.split(leg, " ", -1)
    return F.get(parts, 0), F.get(parts, 1)


def compact_code_split(country_token: Column, locode_token: Column) -> tuple[Column, Column]:
    """Split a compact five-character code such as 'XAKLM' into 'XA' and 'KLM'."""
    compact = locode_token.isNull() & (F.length(country_token) == 5)
    country = F.when(compact, F.substring(country_token, 1, 2)).otherwise(country_token)
    locode = F.when(compact, F.substring(country_token, 3, 3)).otherwise(locode_token)
    return country, locode


def destination_codes(text: Column) -> tuple[Column, Column]:
    """Country and location code named by a destination text."""
    country_token, locode_token = leg_tokens(first_leg(text))
    return compact_code_split(country_token, locode_token)
