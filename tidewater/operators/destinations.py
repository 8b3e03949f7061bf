"""Destination text resolution against the location code list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.destination import destination_codes
from tidewater.operators.dimensions import locode_dimension
from tidewater.session import bounded_broadcast, spread_null_key


def with_destination_codes(df: DataFrame, text_col: str = "destinationFromAIS") -> DataFrame:
    """Adds ``_dest_country`` and ``_dest_locode``; a text without both codes gets a never-matching locode
    spread over the shuffle (see ``spread_null_key``)."""
    country, locode = destination_codes(F.col(text_col))
    key = F.when(country.isNotNull(), locode)
    return df.withColumn("_dest_country", country).withColumn(
        "_dest_locode", spread_null_key(key, F.col(text_col), *[F.col(c) for c in df.columns[:3]], sentinel="\u0000")
    )


def resolve_destinations(df: DataFrame, locodes: DataFrame, text_col: str = "destinationFromAIS",
                         name_col: str = "destination_name") -> DataFrame:
    """Left join of each row's destination codes to the location dimension.

    Matching is exact and case-sensitive; a miss, or a text without a location
    code, gives a null name. ``locodes`` must hold one row per key (see
    ``locode_dimension``). It is broadcast only when a bounded count proves it
    small; otherwise Spark shuffles both sides, with adaptive skew handling for
    popular destinations.
    """
    dim = locodes.select(
        F.col("country").alias("_dest_country"),
        F.col("locode").alias("_dest_locode"),
        F.col("destination_name").alias(name_col),
    )
    coded = with_destination_codes(df, text_col)
    joined = coded.join(bounded_broadcast(dim), on=["_dest_country", "_dest_locode"], how="left")
    return joined.drop("_dest_country", "_dest_locode")


def _words(text: Column) -> Column:
    """The text's words in lower case, split at spaces."""
    return F.filter(F.split(F.lower(text), " +"), lambda word: word != "")


def suggest_locations(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """The locations that each distinct ``destination_text`` may mean, in any case of letters.

    Only the part before the first '>' counts. Its first word, or first two
    words, may be a country and location code; if no code fits, the whole part
    may be a location's name. Adds ``country``, ``locode``,
    ``suggested_name`` and ``matched_by``, all null for a text without a match.
    """
    words = _words(F.substring_index("destination_text", ">", 1))
    first, second = F.get(words, F.lit(0)), F.get(words, F.lit(1))
    parts = texts.select("destination_text", F.array(first, F.concat_ws(" ", first, second)).alias("codes"), F.array_join(words, " ").alias("name"))
    names = locations.where(F.col("Location").isNotNull()).select(
        F.col("Country").alias("country"), F.col("Location").alias("locode"), F.explode(F.array("Name", "NameWoDiacritics")).alias("name"))
    names = names.select("country", "locode", F.array_join(_words(F.col("name")), " ").alias("name")).where("name <> ''").distinct()
    listed = locode_dimension(locations).withColumnRenamed("destination_name", "suggested_name")
    codes = listed.select("*", F.explode(F.array(F.lower(F.concat("country", "locode")), F.lower(F.concat_ws(" ", "country", "locode")))).alias("code"))
    found = ["destination_text", "country", "locode", "suggested_name"]
    by_code = parts.select("destination_text", F.explode(F.array_distinct("codes")).alias("code")).join(codes, "code").select(found).distinct()
    unmatched = parts.join(by_code, "destination_text", "left_anti")
    by_name = unmatched.join(names, "name").join(listed, ["country", "locode"]).select(found)
    suggested = by_code.withColumn("matched_by", F.lit("code")).unionByName(by_name.withColumn("matched_by", F.lit("name")))
    return texts.join(suggested, "destination_text", "left")


def _parts(length: Column, edits: int) -> Column:
    """``(part, start, size)`` of the ``edits + 1`` parts that a name of ``length`` characters is cut into."""
    bound = lambda i: F.floor(length * i / F.lit(edits + 1)).cast("int")
    part = lambda i: F.struct(i.alias("part"), bound(i).alias("start"), (bound(i + 1) - bound(i)).alias("size"))
    return F.transform(F.sequence(F.lit(0), F.lit(edits)), part)


def closest_names(texts: DataFrame, names: DataFrame, max_edits: int = 2) -> DataFrame:
    """``(text, name, edits)``: for each ``text`` the ``name`` values that the fewest edits lead to, ``max_edits`` at most.

    An edit inserts, removes or replaces one character. Each name is cut into
    one part more than there may be edits, so one part is left as it was, no
    further from its place than the number of edits. Texts and names meet on
    such parts only, and the distance is worked out for those pairs.
    """
    size, place = F.length("name"), F.col("p")
    cut = names.select("name", F.explode(_parts(size, max_edits)).alias("p"))
    cut = cut.select("name", size.alias("size"), place["part"].alias("part"), F.expr("substring(name, p.start + 1, p.size)").alias("piece"))

    text_size, near = F.length("text"), F.lit(max_edits)
    looked = texts.select("text", F.explode(F.sequence(F.greatest(text_size - near, F.lit(1)), text_size + near)).alias("size"))
    looked = looked.select("text", "size", F.explode(_parts(F.col("size"), max_edits)).alias("p"))
    looked = looked.select("text", "size", "p", F.explode(F.sequence(F.greatest(place["start"] - near, F.lit(0)), place["start"] + near)).alias("at"))
    looked = looked.where(F.col("at") + place["size"] <= text_size).select("text", "size", place["part"].alias("part"), F.expr("substring(text, at + 1, p.size)").alias("piece"))

    met = looked.distinct().join(cut, ["size", "part", "piece"]).select("text", "name", F.levenshtein("text", "name", max_edits).alias("edits"))
    found = met.where(F.col("edits") >= 0).groupBy("text", "name").agg(F.min("edits").alias("edits"))
    fewest = found.groupBy("text").agg(F.min("edits").alias("edits"))
    return found.join(fewest, ["text", "edits"]).select("text", "name", "edits")


def respelt_locations(texts: DataFrame, locations: DataFrame, max_edits: int = 2, least_length: int = 6) -> DataFrame:
    """The locations whose names are spelt almost like each distinct ``destination_text``.

    Only the part before the first '>' counts, its words joined by single
    spaces, in any case of letters. Parts of fewer than ``least_length``
    characters, which may be codes, match nothing. Adds ``country``,
    ``locode``, ``suggested_name`` and ``edits``, all null for a text without a match.
    """
    words = F.array_join(_words(F.substring_index("destination_text", ">", 1)), " ")
    parts = texts.select("destination_text", words.alias("text")).where(F.length("text") >= least_length)
    names = locations.where(F.col("Location").isNotNull()).select(
        F.col("Country").alias("country"), F.col("Location").alias("locode"), F.explode(F.array("Name", "NameWoDiacritics")).alias("name"))
    names = names.select("country", "locode", F.lower("name").alias("name")).where("name <> ''").distinct()
    closest = closest_names(parts.select("text").distinct(), names.select("name").distinct(), max_edits)
    listed = locode_dimension(locations).withColumnRenamed("destination_name", "suggested_name")
    found = parts.join(closest, "text").join(names, "name").select("destination_text", "country", "locode", "edits").distinct()
    found = found.join(listed, ["country", "locode"]).select("destination_text", "country", "locode", "suggested_name", "edits")
    return texts.join(found, "destination_text", "left")
