"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

FEED_TABLES = ["certificate_feed", "score_feed", "debtor_link_feed", "individual_feed", "company_feed",
               "debt_type_feed", "status_feed", "later_certificate_feed"]


def duckdb_rows(feed_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(feed_dir, t)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, datetime.date):
        return ("d", v)
    return ("s", v)


def _key(row):
    return tuple((k, round(v, 4) if k == "n" and v is not None and not math.isnan(v) else v) for k, v in row)


def assert_same_rows(spark_rows: list[tuple], ref_rows: list[tuple], rel: float = 1e-9) -> None:
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=lambda r: repr(_key(r)))
    right = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=lambda r: repr(_key(r)))
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs reference {len(right)}"
    for a, b in zip(left, right):
        for (ka, va), (kb, vb) in zip(a, b):
            if ka == "n" and kb == "n" and va is not None and vb is not None:
                assert math.isclose(va, vb, rel_tol=rel, abs_tol=1e-9), f"{a} != {b}"
            else:
                assert (ka, va) == (kb, vb) or (va is None and vb is None), f"{a} != {b}"
