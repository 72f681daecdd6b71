"""Compare a Spark result with the rows a DuckDB statement returns over the same raw tables.

Both sides are reduced to bags of rows: numbers are compared to nine significant
digits (sums may be added up in another order), instants are compared as naive UTC
times, and arrays and maps are compared element by element.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

RAW_TABLES = ("station_trips", "station_trip_updates", "tow_samples", "tow_segments", "phyto_csv_exports", "ocean_grid", "station_phyto_counts", "tow_phyto_counts", "station_zoo_counts",
              "tow_zoo_counts", "taxon_changelog", "daily_phyto_flat", "phyto_flat", "zoo_flat", "zone_boxes", "zone_boxes_fine")


def connect(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each raw table of ``root`` registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if f == 0:
            return 0.0
        return float(f"{f:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def duck_bag(root: str, sql: str, columns: list[str]) -> Counter:
    con = connect(root)
    try:
        res = con.execute(sql)
        names = [d[0] for d in res.description]
        rows = res.fetchall()
    finally:
        con.close()
    assert sorted(names) == sorted(columns), (names, columns)
    idx = [names.index(c) for c in columns]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rows)


def spark_bag(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def assert_same(df, root: str, sql: str) -> None:
    """Assert that ``df`` holds exactly the rows (as a bag) that ``sql`` returns over ``root``."""
    got = spark_bag(df)
    want = duck_bag(root, sql, df.columns)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")
