"""AIS navigational status: code labels and the display classes built on them."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# AIS navigational status codes 0-15 and their labels, spelled as the fleet feed
# shows them; any other code has no label.
STATUS_LABELS = {
    0: "Under way using engine",
    1: "At anchor",
    2: "Not under command",
    3: "Restricted manoeuverability",
    4: "Constrained by her draught",
    5: "Moored",
    6: "Aground",
    7: "Engaged in Fishing",
    8: "Under way sailing",
    9: "Reserved for future amendment of Navigational Status for HSC",
    10: "Reserved for future amendment of Navigational Status for WIG",
    11: "Reserved for future use",
    12: "Reserved for future use",
    13: "Reserved for future use",
    14: "AIS-SART is active",
    15: "Not defined (default)",
}

UNDER_WAY_USING_ENGINE = STATUS_LABELS[0]

# Marker colours per status class: under way, at anchor, moored, not under
# command, anything else.
COLOR_UNDER_WAY = "#059669"
COLOR_AT_ANCHOR = "#eab308"
COLOR_MOORED = "#ea580c"
COLOR_NOT_UNDER_COMMAND = "#7c3aed"
COLOR_OTHER = "#4b5563"

# Codes whose reports may show a current port under the documented rule.
PORT_STATUS_CODES = (1, 5)

def status_label(code: Column) -> Column:
    """Label of a status code; null for null or unknown codes."""
    labels = F.create_map(*[F.lit(x) for x in chain(*STATUS_LABELS.items())])
    return F.try_element_at(labels, code)


def status_color(label: Column) -> Column:
    """Marker colour of a status label; the first matching rule wins."""
    return (
        F.when(label.contains("Under way"), COLOR_UNDER_WAY)
        .when(label == "At anchor", COLOR_AT_ANCHOR)
        .when(label == "Moored", COLOR_MOORED)
        .when(label == "Not under command", COLOR_NOT_UNDER_COMMAND)
        .otherwise(COLOR_OTHER)
    )


def badge_label(label: Column) -> Column:
    """Text shown on the status badge: the label, or 'N/A' when null or empty."""
    return F.when(label.isNull() | (label == ""), F.lit("N/A")).otherwise(label)


def status_category(label: Column) -> Column:
    """Four-way badge category: under_way, at_anchor, moored or other."""
    return (
        F.when(label.contains("Under way"), "under_way")
        .when(label == "At anchor", "at_anchor")
        .when(label == "Moored", "moored")
        .otherwise("other")
    )


def port_shown_compat(label: Column) -> Column:
    """Port visibility under the compatibility rule: hidden only for code 0."""
    return ~label.eqNullSafe(F.lit(UNDER_WAY_USING_ENGINE))


def port_shown_documented(code: Column) -> Column:
    """Port visibility as documented: only anchored or moored vessels are at a port."""
    return F.coalesce(code.isin(*PORT_STATUS_CODES), F.lit(False))
