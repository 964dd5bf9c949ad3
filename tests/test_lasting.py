"""Tables that outlive a run: the history of deliveries, merges into the stored fact, and the refresh of a warehouse."""

import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from arrears import jobs
from arrears.plans import history, merge
from arrears.plans.load import LoadError, TableStore
from arrears.plans.merge import FACT
from arrears.sources.feeds import Feeds
from arrears.sources.lasting import ConflictError, LastingTables
from tests.conftest import data_dir


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(params=["sf0.01", "odd"])
def feed_dir(request):
    return data_dir(request.param)


def test_first_commit_wins_and_drafts_stay_unseen(spark, scratch_dir):
    tables, schema = LastingTables(spark, f"{scratch_dir}/a table"), "v int"
    one, two = (spark.createDataFrame([(i,)], schema) for i in (1, 2))
    start = tables.current()
    lost, first = tables.write(two), tables.write(one)
    after = tables.commit(start, {"t": first})
    with pytest.raises(ConflictError):
        tables.commit(start, {"t": lost})
    assert tables.current() == after and after.version == 1
    assert rows(tables.read(after, "t", one.schema)) == [(1,)]
    assert rows(tables.read(start, "t", one.schema)) == []
    later = tables.commit(after, {"u": tables.write(two)})
    assert rows(tables.read(later, "t", one.schema)) == [(1,)] and rows(tables.read(later, "u", one.schema)) == [(2,)]
    assert all(name.endswith(".json") for name in os.listdir(f"{scratch_dir}/a table/versions") if not name.startswith("."))


def test_history_holds_both_deliveries_as_staged(spark, feed_dir, scratch_dir):
    found = jobs.append_certificate_history(spark, feed_dir, scratch_dir)
    expected = [
        (delivery, *r) for delivery, wh in ((1, jobs.from_feeds(spark, feed_dir)), (2, jobs.later_delivery(spark, feed_dir)))
        for r in wh.staged_certificates.collect()
    ]
    assert rows(found) == sorted(expected, key=repr)
    with pytest.raises(LoadError, match="already stored"):
        jobs.append_certificate_history(spark, feed_dir, scratch_dir)
    assert rows(history.read_history(LastingTables(spark, scratch_dir))) == sorted(expected, key=repr)


def test_faulty_deliveries_leave_the_history_as_it_was(spark, scratch_dir):
    staged = jobs.from_feeds(spark, data_dir("sf0.001")).staged_certificates
    tables = LastingTables(spark, scratch_dir)
    before = history.append_delivery(tables, 1, staged)
    faults = {
        "unique": staged.unionByName(staged.limit(1)),
        "already stored": staged.limit(1),
        **{f"not_null:{c}": staged.withColumn(c, F.lit(None).cast(staged.schema[c].dataType))
           for c in ("numCDA", "anoInscricao", "idNaturezaDivida", "codSituacaoCDA", "ValSaldo")},
    }
    for rule, faulty in faults.items():
        with pytest.raises(LoadError, match=rule):
            history.append_delivery(tables, 1 if rule == "already stored" else 2, faulty)
    # A balance of 14 integer digits.
    feeds = Feeds(spark, data_dir("sf0.001"))
    large = {**{n: feeds[n] for n in ("debt_type_feed",)}, "certificate_feed": feeds.certificates.withColumn("ValSaldo", F.lit("12345678901234.00"))}
    with pytest.raises(LoadError, match="not_null:ValSaldo"):
        history.append_delivery(tables, 2, jobs.Warehouse.from_feeds(Feeds.from_frames(spark, large)).staged_certificates)
    assert tables.current() == before
    # Columns are matched by name.
    history.append_delivery(tables, 2, staged.select(*reversed(staged.columns)))
    assert history.read_history(tables).groupBy("numCDA").count().where("count <> 2").count() == 0


def test_two_merges_equal_a_full_build_and_leave_untouched_files(spark, feed_dir, scratch_dir):
    feeds, tables = Feeds(spark, feed_dir), LastingTables(spark, scratch_dir)
    last = feeds.certificates.agg(F.max("line_no")).first()[0]
    crosswalk = jobs.from_feeds(spark, feed_dir).crosswalk
    part = lambda df, low, high: df.where((F.col("line_no") > low) & (F.col("line_no") <= high))
    cuts = [-1, last // 2, last * 3 // 4, 1 << 60]
    for low, high in zip(cuts, cuts[1:]):
        done = merge.merge_delivery(tables, part(feeds.certificates, low, high), part(feeds.scores, low, high), crosswalk)
        up_to = {"certificate_feed": part(feeds.certificates, -1, high), "score_feed": part(feeds.scores, -1, high), "debt_type_feed": feeds.debt_types}
        assert rows(merge.read_fact(tables, done)) == rows(jobs.Warehouse.from_feeds(Feeds.from_frames(spark, up_to)).fact)
    # A single score for a certificate without one: only its file is written again.
    fact = merge.read_fact(tables, done)
    known = {r.numCDA for r in feeds.scores.select("numCDA").distinct().collect()}
    number = next(r.num_cda for r in fact.where("prob_recuperacao IS NULL").orderBy("num_cda").collect() if r.num_cda not in known)
    score = spark.createDataFrame([(1 << 61, number, 0.25, "made up")], feeds.scores.schema)
    after = merge.merge_delivery(tables, feeds.certificates.limit(0), score, crosswalk)
    assert rows(merge.read_fact(tables, after).exceptAll(fact).select("num_cda", "prob_recuperacao")) == [(number, 0.25)]
    assert len(set(done.files[FACT]) - set(after.files[FACT])) == 1
    assert merge.read_fact(tables, after).count() == fact.count()


def test_merge_job_continues_a_stored_fact(spark, scratch_dir):
    folder = data_dir("sf0.001")
    expected = rows(jobs.from_feeds(spark, folder).fact)
    for _ in range(2):
        assert rows(jobs.merge_certificate_delivery(spark, folder, target=scratch_dir)) == expected


def test_refresh_replaces_all_tables_or_none(spark, scratch_dir, monkeypatch):
    folder = data_dir("sf0.001")
    counts = {r.table_name: (r.rows_before, r.rows_after) for r in jobs.refresh_warehouse(spark, folder, scratch_dir).collect()}
    later = jobs.later_delivery(spark, folder)
    assert len(counts) == 12
    assert counts["cda"] == (jobs.from_feeds(spark, folder).staged_certificates.count(), later.staged_certificates.count())
    assert counts["fatos_cdas"][1] == later.fact.count()
    assert all(before == after for name, (before, after) in counts.items() if name not in ("cda", "fatos_cdas", "jun_cdas_devedores"))
    store = TableStore(spark, scratch_dir)
    stands = store.latest_commit()
    without_year = Feeds.from_frames(spark, {**{n: later.feeds[n] for n in jobs.FEEDS}, "certificate_feed": later.feeds.certificates.withColumn("anoInscricao", F.lit(None))})
    monkeypatch.setattr(jobs, "later_delivery", lambda *_: jobs.Warehouse.from_feeds(without_year))
    with pytest.raises(LoadError):
        jobs.refresh_warehouse(spark, folder, scratch_dir)
    assert store.latest_commit() == stands


def test_feeds_may_lack_columns_that_no_table_needs(spark, scratch_dir):
    folder = data_dir("sf0.001")
    lean = {name: spark.read.parquet(f"{folder}/{name}.parquet").drop(*jobs.UNNEEDED.get(name, ())) for name in jobs.FEEDS}
    for name, df in lean.items():
        df.write.parquet(f"{scratch_dir}/{name}.parquet")
    assert rows(jobs.build_warehouse(spark, scratch_dir)) == rows(jobs.build_warehouse(spark, folder))


def test_change_log_lists_every_changed_value(spark, feed_dir):
    old, new = ({r.numCDA: r.asDict() for r in wh.staged_certificates.collect()} for wh in (jobs.from_feeds(spark, feed_dir), jobs.later_delivery(spark, feed_dir)))

    def text(column, value):
        if value is None:
            return None
        if column == "datCadastramento":
            return value.strftime("%Y-%m-%d")
        return value.strftime("%Y-%m-%d %H:%M:%S.%f") if column == "DatSituacao" else str(value)

    expected = {
        (number, c, text(c, old[number][c]), text(c, new[number][c]))
        for number in old.keys() & new.keys() for c in old[number] if text(c, old[number][c]) != text(c, new[number][c])
    }
    found = jobs.delivery_change_log(spark, feed_dir).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_payment_history_by_hand(spark, feed_dir):
    wh, later = jobs.from_feeds(spark, feed_dir), jobs.later_delivery(spark, feed_dir)
    state = {r.numCDA: r for side in (wh, later) for r in side.staged_certificates.collect()}
    paid = {r.id_situacao for r in wh.statuses.collect() if r.status_group == "Quitada"}
    names = {r.id_devedor: r.nome for r in wh.dim_debtors.collect()}
    expected = defaultdict(lambda: [0, Decimal(0)])
    for number, debtor in {(r.numCDA, r.idPessoa) for r in wh.staged_links.collect()}:
        r = state.get(number)
        if r and r.codSituacaoCDA in paid and r.ValSaldo is not None and r.ValSaldo >= 0 and debtor in names:
            cell = expected[debtor, r.DatSituacao.year]
            cell[0], cell[1] = cell[0] + 1, cell[1] + r.ValSaldo
    found = {(r.id_devedor, r.ano_pagamento): (r.nome, r.certificates, r.saldo) for r in jobs.debtor_payment_history(spark, feed_dir).collect()}
    assert found == {key: (names[key[0]], n, saldo) for key, (n, saldo) in expected.items()}
