"""Laws that tie the jobs together, and invariance under input partitioning."""

import pytest
from pyspark.sql import functions as F

from arrears import jobs
from arrears.plans import audit, reports
from arrears.plans.warehouse import Warehouse
from arrears.sources.feeds import Feeds
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def wh(spark, request):
    return Warehouse.from_feeds(Feeds(spark, data_dir(request.param)))


def _total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_counts_and_balances_add_up(wh):
    n = wh.fact.count()
    balance = _total(wh.fact, "valor_saldo")
    assert _total(reports.registrations_by_year(wh), "Quantidade") == n
    assert _total(reports.count_by_debt_type(wh), "Quantidade") == n
    assert abs(_total(reports.balance_by_debt_type(wh), "Saldo") - float(balance)) < 0.01
    assert _total(reports.balance_by_year_and_debt_type(wh), "certificates") == n
    assert _total(reports.multi_debtor_certificates(wh), "certificates") == n
    running = reports.running_balance_by_year(wh).orderBy(F.col("ano").desc()).first()
    assert running.running_saldo == balance
    by_family = reports.registrations_by_year_and_family(wh).join(reports.registrations_by_year(wh), "ano")
    assert by_family.where(
        F.col("IPTU") + F.col("ISS") + F.col("Taxas") + F.col("Multas") + F.col("ITBI") + F.col("other")
        != F.col("Quantidade")).count() == 0


def test_quarantine_reports_complete_the_tables(wh):
    lines = wh.feeds.certificates.select("line_no").distinct().count()
    assert wh.fact.count() + audit.certificate_rejects(wh.feeds).count() == lines
    pairs = wh.staged_links.distinct().count()
    assert wh.bridge_pairs.count() + audit.link_rejects(wh).count() == pairs
    assert _total(audit.date_cleaning_report(wh.feeds), "certificates") == wh.staged_certificates.count()
    hist = reports.certificates_per_debtor_histogram(wh)
    assert _total(hist.select((F.col("certificates") * F.col("debtors")).alias("x")), "x") == wh.bridge_pairs.count()


def test_pages_concatenate_to_the_sorted_result(wh):
    full = [r.numCDA for r in reports.search_certificates(wh, sort_by="valor", sort_order="desc",
                                                          limit=400).collect()]
    pages = []
    for skip in range(0, 400, 75):
        pages += [r.numCDA for r in reports.search_certificates(
            wh, sort_by="valor", sort_order="desc", skip=skip, limit=min(75, 400 - skip)).collect()]
    assert pages == full and len(set(full)) == len(full)


def test_curve_is_monotone_and_reaches_100(wh):
    rows = sorted(reports.cumulative_balance_curve(wh).collect(), key=lambda r: r.Percentual)
    sizes = {r.family: r.certificates for r in reports.family_summary(wh).collect() if r.family}
    for fam, n in sizes.items():
        values = [r[fam] for r in rows]
        nonzero = [v for v in values if v != 0.0]
        assert nonzero == sorted(nonzero)
        if n >= 100:
            assert abs(rows[-1][fam] - 100.0) < 1e-9


@pytest.mark.parametrize("job", ["count_by_debt_type", "status_distribution", "cumulative_balance_curve",
                                 "debtor_exposure", "stage_individuals"])
def test_results_do_not_depend_on_input_partitioning(spark, job):
    feed_dir = data_dir("sf0.01")
    plain = Warehouse.from_feeds(Feeds(spark, feed_dir))
    frames = {name: spark.read.parquet(f"{feed_dir}/{name}.parquet").repartition(13, F.rand(7))
              for name in ["certificate_feed", "score_feed", "debtor_link_feed", "individual_feed",
                           "company_feed", "debt_type_feed", "status_feed"]}
    shuffled = Warehouse.from_feeds(Feeds.from_frames(spark, frames))

    def run(w):
        if job == "stage_individuals":
            return sorted(map(tuple, w.staged_individuals.collect()), key=repr)
        return sorted(map(tuple, getattr(reports, job)(w).collect()), key=repr)

    assert run(plain) == run(shuffled)
