"""The two lookup lists used for enrichment: location codes and ports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def locode_dimension(locations: DataFrame) -> DataFrame:
    """One destination name per (country, location) code.

    Country headings (null location) are left out; a key listed more than
    once keeps its least non-null name, so the lookup never multiplies rows.
    """
    return (
        locations.where(F.col("Location").isNotNull())
        .groupBy(F.col("Country").alias("country"), F.col("Location").alias("locode"))
        .agg(F.min("Name").alias("destination_name"))
    )


def port_dimension(ports: DataFrame) -> DataFrame:
    """Ports under working names with an identity equal for equal rows.

    ``port_id`` hashes the four kept columns together with their null flags,
    so rows that differ only in which part is null get different ids.
    """
    lat, lon, city, country = (F.col(c) for c in ("LATITUDE", "LONGITUDE", "CITY", "COUNTRY"))
    port_id = F.xxhash64(lat, lon, city, country, lat.isNull(), lon.isNull(), city.isNull(), country.isNull())
    return ports.select(
        port_id.alias("port_id"),
        lat.alias("port_latitude"),
        lon.alias("port_longitude"),
        city.alias("city"),
        country.alias("current_country"),
    )
