"""Bronze report values to the enriched silver table.

Two rules are offered. ``enrich_reports`` is the documented behaviour: every
report with a vessel number becomes one silver row, whatever else arrives in
the same batch, and only anchored or moored vessels show a port.
``enrich_batch_compat`` is the compatibility rule, applied to one batch:
reports are paired with every port in the box, reports without a pair are
dropped, one pair per vessel survives (the closest to a port, not the newest)
and every status but 'Under way using engine' shows the port.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.display import port_label
from tidewater.functions.status import PORT_STATUS_CODES, UNDER_WAY_USING_ENGINE
from tidewater.operators.destinations import resolve_destinations
from tidewater.operators.ports import closest_pair_per_group, nearest_port
from tidewater.operators.reports import decode_status, flat_reports
from tidewater.schemas import SILVER_COLUMNS

REPORT_COLUMNS = ["imo", "vesselName", "latitude", "longitude", "course", "speed", "navigationalStatus",
                  "timeStamp", "ETA", "destination"]


def prepared_reports(values: DataFrame, locodes: DataFrame, value_col: str = "value",
                     require_imo: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Parsed reports with status label, raw ``status_code``, resolved ``destination`` and the input's ``keep`` columns."""
    flat = decode_status(flat_reports(values, value_col, keep=list(keep), require_imo=require_imo))
    resolved = resolve_destinations(flat.drop("destination"), locodes, "destinationFromAIS", "destination")
    return resolved.select(*keep, *REPORT_COLUMNS, "status_code")


def enrich_reports(values: DataFrame, locodes: DataFrame, ports_dim: DataFrame, value_col: str = "value",
                   degrees: float = 1.0, wrap: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Documented enrichment: one silver row per report whose value parses to a vessel number.

    The nearest port is looked up only for codes 1 and 5, the only reports
    that show one, so other reports skip the distance work. Stateless and
    row-by-row, so it gives the same rows in batch and in any micro-batching.
    The input's ``keep`` columns follow the silver columns.
    """
    reports = prepared_reports(values, locodes, value_col, require_imo=True, keep=keep)
    eligible = F.col("status_code").isin(*PORT_STATUS_CODES)
    matched = nearest_port(reports, ports_dim, degrees, wrap, eligible=eligible)
    current_port = F.when(F.col("distance_km").isNotNull(), port_label(F.col("city"), F.col("current_country")))
    return matched.select(*REPORT_COLUMNS, current_port.alias("current_port"), *keep).select(*SILVER_COLUMNS, *keep)


def enrich_batch_compat(values: DataFrame, locodes: DataFrame, ports_dim: DataFrame, value_col: str = "value",
                        degrees: float = 1.0) -> DataFrame:
    """The compatibility rule over one batch: one row per vessel, the report closest to any port.

    All reports with a null vessel number form one group. Ties after rounding
    the distance to six decimals are broken by the report's own columns, then
    the port's, so the result is deterministic.
    """
    return enrich_groups_compat(values, locodes, ports_dim, [], value_col, degrees).select(*SILVER_COLUMNS)


def enrich_groups_compat(values: DataFrame, locodes: DataFrame, ports_dim: DataFrame, batch_cols: Sequence[str],
                         value_col: str = "value", degrees: float = 1.0) -> DataFrame:
    """The compatibility rule, applied to each value of ``batch_cols`` as a batch of its own.

    Besides those and the silver columns, ``distance_km`` says how far the
    port is, rounded to six decimals.
    """
    reports = prepared_reports(values, locodes, value_col, keep=batch_cols)
    # A report's nearest port is all that can win, so pairs with its other ports are not built.
    pairs = nearest_port(reports.drop("status_code"), ports_dim, degrees).where(F.col("distance_km").isNotNull())
    best = closest_pair_per_group(pairs, "imo", [c for c in REPORT_COLUMNS if c != "imo"], batch_cols)
    shown = ~F.col("navigationalStatus").eqNullSafe(F.lit(UNDER_WAY_USING_ENGINE))
    current_port = F.when(shown, port_label(F.col("city"), F.col("current_country")))
    return best.select(*batch_cols, *REPORT_COLUMNS, current_port.alias("current_port"), F.round("distance_km", 6).alias("distance_km"))
