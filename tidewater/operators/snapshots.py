"""Landed fleet API responses to keyed vessel messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.reports import is_json_object


# Everything up to the next NaN or Infinity number token, whole strings
# included, and the token. Spark would re-serialise such a number as a quoted
# string, so it is wrapped in marker characters (a private-use code point)
# before the array is split and unwrapped afterwards, which keeps it a number
# and leaves genuine "NaN" strings alone.
NON_FINITE_TOKEN = r'\G((?:[^"NI-]++|-(?!I)|"(?:[^"\\]++|\\.)*+")*+)(NaN|-?Infinity)'
_MARK = "\ue000"


def explode_snapshots(snapshots: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of each response body that is a JSON array.

    ``element_index`` is the 0-based place in the array and ``element`` the
    element re-serialised as compact JSON (unknown fields and non-ASCII text
    kept). Any other body - null, an error object, HTML, an empty array, an
    array with text after it - gives no rows. ``keep`` names further input
    columns to carry along.
    """
    body = F.col("body")
    marked = F.when(body.contains("NaN") | body.contains("Infinity"), F.regexp_replace(body, NON_FINITE_TOKEN, f'$1"{_MARK}$2{_MARK}"')).otherwise(body)
    # Inside one more pair of brackets, text after the array spoils the parse or makes a second element.
    arrays = F.from_json(F.concat(F.lit("["), marked, F.lit("]")), "array<array<string>>")
    exploded = snapshots.withColumn("_texts", F.when(F.size(arrays) == 1, F.get(arrays, F.lit(0)))).select(
        *keep,
        "snapshot_id",
        F.posexplode(_as_json("_texts", marked)).alias("element_index", "element"),
    )
    restored = F.regexp_replace(F.col("element"), f'"{_MARK}(NaN|-?Infinity){_MARK}"', "$1")
    return exploded.withColumn("element", restored)


def _as_json(texts: str, body: Column) -> Column:
    """The array column ``texts`` with quotes around its strings and ``null`` for its nulls.

    Parsing to text loses both. Only bodies that may hold such elements are
    parsed again, with the types kept.
    """
    odd = F.exists(texts, lambda text: text.isNull() | ~text.startswith("{")) | F.regexp_like(body, F.lit(r'[\[,]\s*"\s*\{'))
    typed = F.coalesce(F.when(odd, F.from_json(body, "array<variant>")), F.from_json(F.lit("[]"), "array<variant>"))
    lost = lambda text, value: value.isNotNull() & (text.isNull() | (F.schema_of_variant(value) == "STRING"))
    return F.zip_with(texts, typed, lambda text, value: F.when(lost(text, value), F.to_json(value)).otherwise(text))


def imo_text(element: Column) -> Column:
    """The element's imo as text: digits for an integer, a string as itself, a float as written."""
    return F.from_json(element, "imo string")["imo"]


def publishable(elements: DataFrame) -> DataFrame:
    """Elements the producer would publish: JSON objects whose imo is present and truthy.

    An imo that is null, the number 0, the empty string or false is dropped,
    as is a missing one; quoted, fractional and wide numbers pass. There is no
    check-digit test. The JSON type of the imo is told apart by typed parses:
    a boolean or double field only parses from a JSON boolean or number.
    """
    element = F.col("element")
    text = imo_text(element)
    as_bool = F.from_json(element, "imo boolean")["imo"]
    as_number = F.from_json(element, "imo double")["imo"]
    falsy = text.isNull() | (text == "") | (as_bool == F.lit(False)) | (as_number == 0)
    return elements.where(is_json_object(element) & ~F.coalesce(falsy, F.lit(False)))


def message_columns(publishable_elements: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``key`` (the imo as text) and ``value`` (the element JSON) as text, and the input's ``keep`` columns."""
    return publishable_elements.select(
        *keep,
        "snapshot_id",
        "element_index",
        imo_text(F.col("element")).alias("key"),
        F.col("element").alias("value"),
    )


def encode_messages(messages: DataFrame) -> DataFrame:
    """Text key and value to UTF-8 bytes, as a message topic stores them."""
    return messages.withColumn("key", F.encode("key", "UTF-8")).withColumn("value", F.encode("value", "UTF-8"))
