"""Destination text: legs, tokens, location codes and the location lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.destination import compact_code_split, first_leg, leg_tokens
from tidewater.functions.instants import event_time, utc_date
from tidewater.operators.destinations import resolve_destinations, respelt_locations, suggest_locations
from tidewater.operators.dimensions import locode_dimension as build_locode_dimension
from tidewater.operators.reports import flat_reports
from tidewater.plans.reports import PARSED_BRONZE_SQL
from tidewater.session import materialize, read_table, spread


def destination_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null destination texts of bronze with the number of rows carrying each.

    Counting is a grouped aggregate with map-side partial counts, so a popular
    destination does not concentrate rows in one task.
    """
    flat = flat_reports(spread(read_table(spark, folder, "bronze_reports").select("value")))
    return (
        flat.where(F.col("destinationFromAIS").isNotNull())
        .groupBy(F.col("destinationFromAIS").alias("destination_text"))
        .agg(F.count(F.lit(1)).alias("reports"))
    )


def destination_first_leg(spark: SparkSession, folder: str) -> DataFrame:
    """Each destination text with its first leg (the text before the first ' > ') and its row count."""
    texts = destination_texts(spark, folder)
    return texts.select("destination_text", first_leg(F.col("destination_text")).alias("first_leg"), "reports")


def destination_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each destination text's first leg split into a country and a location token on single spaces."""
    texts = destination_texts(spark, folder)
    country_token, locode_token = leg_tokens(first_leg(F.col("destination_text")))
    return texts.select("destination_text", country_token.alias("country_token"), locode_token.alias("locode_token"))


def compact_locode_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each destination text's final country and location code, compact five-character codes split 2 + 3."""
    texts = destination_texts(spark, folder)
    country, locode = compact_code_split(*leg_tokens(first_leg(F.col("destination_text"))))
    return texts.select("destination_text", country.alias("country"), locode.alias("locode"))


def destination_resolution_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of reports per UTC day whose destination text resolves to a location, to watch the lookup's coverage."""
    reports = flat_reports(spread(read_table(spark, folder, "bronze_reports").select("value")), require_imo=True)
    texts = reports.groupBy(utc_date(event_time(F.col("timeStamp"))).alias("day"), "destinationFromAIS").agg(F.count(F.lit(1)).alias("n"))
    resolved = resolve_destinations(texts, locode_dimension(spark, folder), "destinationFromAIS", "destination_name")
    counted = lambda kept: F.coalesce(F.sum(F.when(kept, F.col("n"))), F.lit(0))
    totals = resolved.groupBy("day").agg(
        F.sum("n").alias("reports"),
        counted(F.col("destinationFromAIS") != "").alias("with_text"),
        counted(F.col("destination_name").isNotNull()).alias("resolved"),
    )
    return totals.withColumn("resolution_rate", F.col("resolved") / F.col("reports"))


def locode_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The location lookup: one destination name per (country, location) code."""
    return build_locode_dimension(read_table(spark, folder, "locations"))


def destination_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each destination text resolved to a place name through the location list."""
    texts = destination_texts(spark, folder)
    dim = build_locode_dimension(read_table(spark, folder, "locations"))
    country, locode = compact_code_split(*leg_tokens(first_leg(F.col("destination_text"))))
    resolved = resolve_destinations(texts, dim, "destination_text", "destination_name")
    return resolved.select("destination_text", country.alias("country"), locode.alias("locode"),
                           "destination_name", "reports")


def destination_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """For destination texts that the lookup misses, the locations they most likely mean, to mend its coverage."""
    missed = destination_lookup(spark, folder).where(F.col("destination_name").isNull())
    suggested = suggest_locations(materialize(missed.select("destination_text", "reports")), read_table(spark, folder, "locations"))
    return suggested.select("destination_text", "country", "locode", "suggested_name", "matched_by", "reports")


def misspelt_destinations(spark: SparkSession, folder: str, max_edits: int = 2) -> DataFrame:
    """For destination texts that no code or name fits, the locations whose names are spelt almost the same."""
    unknown = destination_suggestions(spark, folder).where(F.col("matched_by").isNull())
    found = respelt_locations(materialize(unknown.select("destination_text", "reports")), read_table(spark, folder, "locations"), max_edits)
    return found.select("destination_text", "country", "locode", "suggested_name", "edits", "reports")


# DuckDB statement of the destination parsing shared by the queries below:
# first leg before ' > ', tokens on single spaces, compact five-character codes.
DESTINATION_CODES_SQL = f"""
WITH {PARSED_BRONZE_SQL},
texts AS (
  SELECT destinationFromAIS AS destination_text, count(*) AS reports
  FROM parsed WHERE destinationFromAIS IS NOT NULL GROUP BY 1
),
legs AS (
  SELECT *, CASE WHEN strpos(destination_text, ' > ') > 0
                 THEN substr(destination_text, 1, strpos(destination_text, ' > ') - 1)
                 ELSE destination_text END AS first_leg
  FROM texts
),
tokens AS (
  SELECT *, string_split(first_leg, ' ')[1] AS country_token,
         CASE WHEN len(string_split(first_leg, ' ')) >= 2 THEN string_split(first_leg, ' ')[2] END AS locode_token
  FROM legs
),
codes AS (
  SELECT *,
    CASE WHEN locode_token IS NULL AND length(country_token) = 5 THEN substr(country_token, 1, 2)
         ELSE country_token END AS country,
    CASE WHEN locode_token IS NULL AND length(country_token) = 5 THEN substr(country_token, 3, 3)
         ELSE locode_token END AS locode
  FROM tokens
)"""

DESTINATION_FIRST_LEG_SQL = f"""{DESTINATION_CODES_SQL}
SELECT destination_text, first_leg, reports FROM codes
"""

DESTINATION_TOKENS_SQL = f"""{DESTINATION_CODES_SQL}
SELECT destination_text, country_token, locode_token FROM codes
"""

COMPACT_LOCODE_SPLIT_SQL = f"""{DESTINATION_CODES_SQL}
SELECT destination_text, country, locode FROM codes
"""

LOCODE_DIMENSION_SQL = """
SELECT Country AS country, Location AS locode, min(Name) AS destination_name
FROM locations WHERE Location IS NOT NULL GROUP BY 1, 2
"""

DESTINATION_LOOKUP_SQL = f"""{DESTINATION_CODES_SQL},
dim AS ({LOCODE_DIMENSION_SQL})
SELECT c.destination_text, c.country, c.locode, d.destination_name, c.reports
FROM codes c LEFT JOIN dim d ON c.country = d.country AND c.locode = d.locode
"""

DESTINATION_SUGGESTIONS_SQL = f"""
WITH looked_up AS ({DESTINATION_LOOKUP_SQL}),
missed AS (
  SELECT destination_text, reports,
         list_filter(string_split(lower(string_split(destination_text, '>')[1]), ' '), lambda w: w <> '') AS words
  FROM looked_up WHERE destination_name IS NULL
),
dim AS ({LOCODE_DIMENSION_SQL}),
by_code AS (
  SELECT m.destination_text, d.*, 'code' AS matched_by FROM missed m JOIN dim d
  ON lower(d.country || d.locode) = words[1] OR (lower(d.country) = words[1] AND lower(d.locode) = words[2])
),
names AS (
  SELECT DISTINCT Country, Location, list_filter(string_split(lower(n), ' '), lambda w: w <> '') AS words
  FROM (SELECT Country, Location, unnest([Name, NameWoDiacritics]) AS n FROM locations)
),
by_name AS (
  SELECT m.destination_text, d.*, 'name' AS matched_by FROM missed m JOIN names n ON n.words = m.words AND len(m.words) > 0
  JOIN dim d ON d.country = n.Country AND d.locode = n.Location
  WHERE m.destination_text NOT IN (SELECT destination_text FROM by_code)
)
SELECT m.destination_text, s.country, s.locode, s.destination_name AS suggested_name, s.matched_by, m.reports
FROM missed m LEFT JOIN (SELECT * FROM by_code UNION ALL SELECT * FROM by_name) s USING (destination_text)
"""
