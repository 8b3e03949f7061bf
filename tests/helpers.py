import contextlib
import datetime as dt
import io
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["api_snapshots", "vessel_messages", "bronze_reports", "position_history", "locations", "ports"]


def norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, digits) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def bag(rows, digits=6):
    """Multiset of normalised row tuples."""
    return Counter(tuple(norm(v, digits) for v in (r.asDict().values() if hasattr(r, "asDict") else r))
                   for r in rows)


def assert_same_rows(got, want, digits=6):
    g, w = bag(got, digits), bag(want, digits)
    assert g == w, f"only in first: {list((g - w).items())[:5]}; only in second: {list((w - g).items())[:5]}"


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
