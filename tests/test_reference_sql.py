"""Every job that has reference SQL returns the same rows as DuckDB over the same feeds,
both when it builds the star schema from the feeds and when it reads a committed load."""

import tempfile

import pytest

from arrears import jobs
from arrears.plans.sql import available, reference_sql
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir

STREAMING = {"stream_stage_certificates", "stream_balance_by_debt_type", "stream_status_activity_by_month",
             "stream_debtor_bridge"}


@pytest.fixture(scope="module")
def stored_targets(spark):
    """A committed load per feed folder, built once."""
    built = {}

    def get(sf):
        if sf not in built:
            built[sf] = tempfile.mkdtemp(prefix="arrears-stored-")
            jobs.build_warehouse(spark, data_dir(sf), target=built[sf]).collect()
        return built[sf]

    return get


@pytest.mark.parametrize("mode", ["feeds", "stored"])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, monkeypatch, stored_targets, name, sf, mode):
    if mode == "stored" and (name in STREAMING or name.startswith(("stage_", "build_"))):
        pytest.skip("builders and streams never read a committed load")
    feed_dir = data_dir(sf)
    target = stored_targets(sf) if mode == "stored" else tempfile.mkdtemp(prefix="arrears-empty-")
    monkeypatch.setattr(jobs, "default_target", lambda spark, feed_dir: target)
    df = getattr(jobs, name)(spark, feed_dir)
    ref_cols, ref_rows = duckdb_rows(feed_dir, reference_sql(name))
    assert [c.lower() for c in df.columns] == [c.lower() for c in ref_cols]
    assert_same_rows([tuple(r) for r in df.collect()], ref_rows)
