"""Reference SQL (DuckDB dialect) stating what several jobs return.

``warehouse_tables.sql`` defines the staging and warehouse tables as common
table expressions over the feeds; each ``<job>.sql`` is a query over them (or
extends the list with further expressions when it starts with a comma).  The
test suite runs them in DuckDB over the same feeds and compares the results
with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


# Streaming jobs end in the same rows as their batch counterparts.
SAME_AS = {
    "stream_stage_certificates": "stage_certificates",
    "stream_balance_by_debt_type": "balance_by_debt_type",
    "stream_status_activity_by_month": "status_activity_by_month",
    "stream_debtor_bridge": "debtor_bridge_pairs",
}


def available() -> list[str]:
    own = [p.stem for p in _HERE.glob("*.sql") if p.stem not in ("warehouse_tables", "debtor_bridge_pairs")]
    return sorted(own + list(SAME_AS))


def reference_sql(name: str) -> str:
    prefix = (_HERE / "warehouse_tables.sql").read_text()
    body = (_HERE / f"{SAME_AS.get(name, name)}.sql").read_text()
    return prefix.rstrip() + ("\n" if body.lstrip().startswith(",") else "\n") + body
