"""Physical plans: the distributed ranking path, pushdown into the scans, no Python in report plans."""

import tempfile

import pytest

from arrears import jobs
from arrears.operators import ranking
from arrears.plans.sql import reference_sql
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["balance_percentile_buckets", "cumulative_balance_curve", "gini_by_family",
                                  "build_debtor_bridge"])
def test_range_partitioned_ranking_gives_the_same_rows(spark, monkeypatch, name):
    feed_dir = data_dir("sf0.01")
    monkeypatch.setattr(ranking, "SINGLE_TASK_MAX_ROWS", 0)
    monkeypatch.setattr(jobs, "default_target", lambda spark, feed_dir: tempfile.mkdtemp(prefix="arrears-empty-"))
    df = getattr(jobs, name)(spark, feed_dir)
    assert "SinglePartition" not in _plan(df)
    _, ref = duckdb_rows(feed_dir, reference_sql(name))
    assert_same_rows([tuple(r) for r in df.collect()], ref)


@pytest.fixture(scope="module")
def stored(spark):
    feed_dir = data_dir("sf0.01")
    target = tempfile.mkdtemp(prefix="arrears-stored-")
    jobs.build_warehouse(spark, feed_dir, target=target).collect()
    return feed_dir, target


def test_search_filters_reach_the_scan(spark, monkeypatch, stored):
    feed_dir, target = stored
    monkeypatch.setattr(jobs, "default_target", lambda spark, feed_dir: target)
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        df = jobs.search_certificates(spark, feed_dir, minAno=2020, maxAno=2021, minSaldo=100,
                                      agrupamento_situacao=21)
        plan = _plan(df)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    for pushed in ["GreaterThanOrEqual(ano_inscricao,2020)", "LessThanOrEqual(ano_inscricao,2021)",
                   "GreaterThanOrEqual(valor_saldo,100.00)", "EqualTo(fk_situacao,21)"]:
        assert pushed in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("name", ["search_certificates", "debtor_details", "status_distribution",
                                  "registrations_by_year", "cumulative_balance_curve", "count_by_debt_type",
                                  "balance_by_debt_type", "debtor_exposure", "gini_by_family"])
def test_report_plans_stay_in_the_jvm(spark, monkeypatch, stored, name):
    feed_dir, target = stored
    monkeypatch.setattr(jobs, "default_target", lambda spark, feed_dir: target)
    plan = _plan(getattr(jobs, name)(spark, feed_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "FileScan parquet" in plan
