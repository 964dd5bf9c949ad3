"""Small hand-made feeds for unit tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime

from arrears.plans.warehouse import Warehouse
from arrears.schemas import FEEDS
from arrears.sources.feeds import Feeds

TS = datetime.datetime(2020, 5, 1, 10, 0, 0)
STATUSES = [(3, "Cobrança", "A"), (13, "Paga", "A"), (1, "Inscrita", "A"), (2, "Cancelada", "A")]


def cert(line, num, saldo="10.00", year=2020, type_id=1, status=3, date="2020-01-01 00:00:00"):
    return (line, num, year, date, type_id, status, TS, 1, saldo)


def make_feeds(spark, certificates=None, scores=None, links=None, individuals=None, companies=None,
               debt_types=None, statuses=None) -> Feeds:
    rows = {
        "certificate_feed": certificates if certificates is not None else [cert(1, 1)],
        "score_feed": scores or [],
        "debtor_link_feed": links or [],
        "individual_feed": individuals or [],
        "company_feed": companies or [],
        "debt_type_feed": debt_types or [(1, 1, "IPTU Predial", None)],
        "status_feed": [(code, name, None, None, None, kind) for code, name, kind in (statuses or STATUSES)],
    }
    return Feeds.from_frames(spark, {n: spark.createDataFrame(r, FEEDS[n]) for n, r in rows.items()})


def make_warehouse(spark, **kw) -> Warehouse:
    return Warehouse.from_feeds(make_feeds(spark, **kw))
