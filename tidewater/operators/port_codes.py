"""Location codes of ports, which share no key with the list of locations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.geo import position, position_gap_km

# Degrees and minutes, as in '3220S 11139W'.
COORDINATES_PATTERN = r"^([0-9]{2})([0-5][0-9])([NS]) ([0-9]{3})([0-5][0-9])([EW])\z"


def listed_position(coordinates: Column) -> Column:
    """The ``position`` that a location's coordinates name; null for any other text and off the globe."""
    part = lambda group: F.regexp_extract(coordinates, COORDINATES_PATTERN, group)
    degrees = lambda group: (part(group).cast("int") + part(group + 1).cast("int") / 60) * F.when(part(group + 2).isin("S", "W"), -1).otherwise(1)
    return F.when(coordinates.rlike(COORDINATES_PATTERN), position(degrees(1), degrees(4))).cast("struct<latitude: double, longitude: double>")


def port_codes(ports: DataFrame, locations: DataFrame, km: float = 50) -> DataFrame:
    """Each distinct port with the nearest location of its name and country, at most ``km`` away.

    Names are compared in any case. Locations without a known distance count
    after all others; of equals the least country and code is taken. Ports
    without such a location have nulls.
    """
    port = ["port_latitude", "port_longitude", "city", "current_country"]
    distinct = ports.select("LATITUDE", "LONGITUDE", "CITY", "COUNTRY").distinct().toDF(*port)
    countries = locations.where(F.col("Location").isNull()).select(F.lower("Name").alias("_dotted"), F.col("Country").alias("_country")).distinct()
    names = F.explode(F.array_distinct(F.array(F.lower("Name"), F.lower("NameWoDiacritics"))))
    places = locations.where(F.col("Location").isNotNull()).select(
        F.col("Country").alias("_country"), names.alias("_name"), F.col("Location").alias("_locode"), listed_position(F.col("Coordinates")).alias("_place"))
    named = distinct.withColumn("_dotted", F.lower(F.concat(F.lit("."), "current_country"))).withColumn("_name", F.lower("city"))
    met = named.join(countries, "_dotted", "left").join(places, ["_country", "_name"], "left")
    met = met.withColumn("_port", position(F.col("port_latitude"), F.col("port_longitude")))
    met = met.withColumn("_km", position_gap_km(F.col("_port"), F.col("_place")))
    choice = F.struct(F.col("_km").isNull().alias("unknown"), F.round("_km", 6).alias("rounded"), F.col("_country").alias("country"),
                      F.col("_locode").alias("locode"), F.col("_km").alias("distance_km"))
    near = F.col("_locode").isNotNull() & (F.col("_km").isNull() | (F.col("_km") <= km))
    best = met.groupBy(*port).agg(F.min(F.when(near, choice)).alias("best"))
    return best.select(*port, "best.country", "best.locode", "best.distance_km")
