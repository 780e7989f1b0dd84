"""Compare a Spark result with a DuckDB result as bags of rows.

Doubles compare within a relative tolerance (sums may be added in another
order), arrays element by element, timestamps as UTC instants.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["wiki_records", "dump_chunks", "title_list", "page_links", "outlink_lines",
          "inlink_lines", "rank_state_lines", "page_edits", "part", "lineitem"]


def tables_root() -> str:
    """The folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", v.timestamp())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if v is not None and hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((type(x).__name__, round(x, 6) if isinstance(x, float) else repr(x)) for x in row)


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, int):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-300)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def same_rows(spark_rows, duck_rows, rel: float = 1e-9) -> tuple[bool, str]:
    """Whether two results hold the same bag of rows; a message if not."""
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        sa, sb = set(map(_key, a)), set(map(_key, b))
        only_a = [r for r in a if _key(r) not in sb][:3]
        only_b = [r for r in b if _key(r) not in sa][:3]
        return False, f"rows {len(a)} vs {len(b)}; only spark {only_a}; only sql {only_b}"
    for x, y in zip(a, b):
        if not _close(x, y, rel):
            return False, f"differs: {x} vs {y}"
    return True, ""
