"""Streaming jobs over feeds split into out-of-order deliveries, with a stop and a restart."""

import os

import pyarrow.parquet as pq
import pytest

from arrears import jobs
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def _land(feed_dir, landing, feed, parts, which):
    """Writes the chosen parts of a feed (split by line order, largest lines first) as files."""
    table = pq.read_table(os.path.join(feed_dir, f"{feed}.parquet"))
    order = "line_no" if "line_no" in table.column_names else table.column_names[0]
    table = table.sort_by([(order, "descending")])
    size = -(-table.num_rows // parts)
    for i in which:
        pq.write_table(table.slice(i * size, size), os.path.join(landing, f"{feed}_part{i:02d}.parquet"))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_staging_stream_survives_restart_and_redelivery(spark, scratch_dir, sf):
    feed_dir = data_dir(sf)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    target = os.path.join(scratch_dir, "stream")
    _land(feed_dir, landing, "certificate_feed", 4, [0, 1])
    jobs.stream_stage_certificates(spark, feed_dir, target=target, source=landing, max_files_per_trigger=1)
    # The smaller line numbers arrive after the stop; one part is delivered twice.
    _land(feed_dir, landing, "certificate_feed", 4, [2, 3])
    os.link(os.path.join(landing, "certificate_feed_part01.parquet"),
            os.path.join(landing, "certificate_feed_part01_again.parquet"))
    got = jobs.stream_stage_certificates(spark, feed_dir, target=target, source=landing, max_files_per_trigger=1)
    expected = jobs.from_feeds(spark, feed_dir).staged_certificates
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_balance_and_activity_streams_match_batch(spark, scratch_dir, sf):
    feed_dir = data_dir(sf)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    t1, t2 = os.path.join(scratch_dir, "b"), os.path.join(scratch_dir, "m")
    _land(feed_dir, landing, "certificate_feed", 4, [0, 2])
    jobs.stream_balance_by_debt_type(spark, feed_dir, target=t1, source=landing, max_files_per_trigger=1)
    jobs.stream_status_activity_by_month(spark, feed_dir, target=t2, source=landing, max_files_per_trigger=1)
    # After the stop: the smallest lines arrive late, and one part comes twice.
    _land(feed_dir, landing, "certificate_feed", 4, [3, 1])
    os.link(os.path.join(landing, "certificate_feed_part00.parquet"),
            os.path.join(landing, "certificate_feed_part00_again.parquet"))
    bal = jobs.stream_balance_by_debt_type(spark, feed_dir, target=t1, source=landing, max_files_per_trigger=1)
    act = jobs.stream_status_activity_by_month(spark, feed_dir, target=t2, source=landing, max_files_per_trigger=1)
    assert_same_rows([tuple(r) for r in bal.collect()],
                     [tuple(r) for r in jobs.balance_by_debt_type(spark, feed_dir).collect()])
    assert_same_rows([tuple(r) for r in act.collect()],
                     [tuple(r) for r in jobs.status_activity_by_month(spark, feed_dir).collect()])


def test_bridge_stream_with_links_before_certificates(spark, scratch_dir):
    feed_dir = data_dir("sf0.001")
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    target = os.path.join(scratch_dir, "bridge")
    _land(feed_dir, landing, "debtor_link_feed", 2, [0, 1])
    _land(feed_dir, landing, "individual_feed", 2, [1])
    _land(feed_dir, landing, "certificate_feed", 2, [0])
    jobs.stream_debtor_bridge(spark, feed_dir, target=target, source=landing, max_files_per_trigger=1)
    _land(feed_dir, landing, "individual_feed", 2, [0])
    _land(feed_dir, landing, "company_feed", 1, [0])
    _land(feed_dir, landing, "certificate_feed", 2, [1])
    got = jobs.stream_debtor_bridge(spark, feed_dir, target=target, source=landing, max_files_per_trigger=1)
    expected = jobs.from_feeds(spark, feed_dir).bridge_pairs
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


def test_streams_choose_rows_again_after_compaction(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr("arrears.streaming.deltas.COMPACT_EVERY", 2)
    feed_dir = data_dir("sf0.001")
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    _land(feed_dir, landing, "certificate_feed", 5, range(5))
    got = jobs.stream_balance_by_debt_type(spark, feed_dir, target=os.path.join(scratch_dir, "b"), source=landing, max_files_per_trigger=1)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in jobs.balance_by_debt_type(spark, feed_dir).collect()])


def test_aggregate_stream_has_no_python_in_its_plan(spark, scratch_dir):
    from arrears.streaming.deltas import chosen_rows

    feed_dir = data_dir("sf0.001")
    rows = chosen_rows(spark, feed_dir, jobs.from_feeds(spark, feed_dir).crosswalk)
    assert "Python" not in rows._jdf.queryExecution().analyzed().toString()


def test_aggregate_is_added_up_by_many_tasks(spark):
    from arrears.streaming.deltas import DELTA_SCHEMA, _sums

    # Made-up cells: two debt types, one of them taken back.
    cells = spark.createDataFrame([(1, 3, None, 500, 1), (1, 3, None, 250, 1), (2, 3, None, 100, 1), (2, 3, None, -100, -1)], DELTA_SCHEMA)
    sums = _sums(cells)
    assert [tuple(r) for r in sums.collect()] == [(1, 3, None, 750, 2)]
    assert sums.rdd.getNumPartitions() == 1
    assert "Coalesce" not in sums._jdf.queryExecution().sparkPlan().toString()
