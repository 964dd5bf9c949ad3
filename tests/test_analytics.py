"""Jobs without reference SQL, checked against brute force, exact versions or stated bounds."""

import math

import pytest
from pyspark.sql import functions as F

from arrears import jobs
from arrears.plans import reports
from tests.conftest import data_dir

SF = "sf0.01"


@pytest.fixture(scope="module")
def feed_dir():
    return data_dir(SF)


@pytest.mark.parametrize("sf", [SF, "odd"])
def test_approx_distinct_debtors_within_error(spark, sf):
    feed_dir = data_dir(sf)
    wh = jobs.from_feeds(spark, feed_dir)
    exact = {r.t: r.n for r in wh.bridge_pairs.join(
        wh.fact.select(F.col("num_cda").alias("fk_cda"), F.col("fk_natureza").alias("t")), "fk_cda"
    ).groupBy("t").agg(F.count_distinct("fk_devedor").alias("n")).collect()}
    types = {r[0] for r in wh.fact.select("fk_natureza").distinct().collect()}
    got = {r.id_natureza: r.debtors for r in jobs.approx_distinct_debtors_by_type(spark, feed_dir).collect()}
    assert set(got) == types
    for t in types:
        true = exact.get(t, 0)
        if true < 100:
            assert got[t] == true
        else:
            assert abs(got[t] - true) <= 0.05 * true


@pytest.mark.parametrize("sf", [SF, "odd"])
def test_approx_quantiles_rank_error(spark, sf):
    feed_dir = data_dir(sf)
    rows = reports.family_rows(jobs.from_feeds(spark, feed_dir)).collect()
    by_family = {}
    for r in rows:
        by_family.setdefault(r.family, []).append(float(r.valor_saldo))
    out = jobs.approx_balance_quantiles_by_family(spark, feed_dir).collect()
    assert len(out) == 9 * len(by_family)
    for r in out:
        xs = sorted(by_family[r.family])
        n = len(xs)
        positions = [i + 1 for i, x in enumerate(xs) if x == r.balance]
        assert positions, "balance must be a value of the family"
        target = math.ceil(r.q * n)
        assert min(abs(p - target) for p in positions) <= 0.01 * n


@pytest.mark.parametrize("sf", [SF, "odd"])
def test_approx_curve_close_to_exact(spark, sf):
    feed_dir = data_dir(sf)
    exact = {r.Percentual: r for r in jobs.cumulative_balance_curve(spark, feed_dir).collect()}
    approx = {r.Percentual: r for r in jobs.approx_cumulative_balance_curve(spark, feed_dir).collect()}
    assert set(exact) == set(approx)
    for fam in ["IPTU", "ISS", "Taxas", "Multas", "ITBI"]:
        prev = -1.0
        for p in sorted(exact):
            e, a = exact[p][fam], approx[p][fam]
            if e == 0.0:
                assert a == 0.0
            else:
                assert abs(a - e) <= max(0.01 * e, 0.05)
            assert a >= prev or a == 0.0
            prev = a


def test_audit_sample_bounds_and_reproducible(spark, feed_dir):
    wh = jobs.from_feeds(spark, feed_dir)
    truth = {r.num_cda: (r.family, r.valor_saldo) for r in wh.fact_with_types().select(
        "num_cda", "family", "valor_saldo").collect()}
    sizes = {}
    for fam, _ in truth.values():
        sizes[fam] = sizes.get(fam, 0) + 1
    a = jobs.audit_sample_by_family(spark, feed_dir, 0.01, 7).collect()
    b = jobs.audit_sample_by_family(spark, feed_dir, 0.01, 7).collect()
    assert sorted(a) == sorted(b)
    assert len({r.num_cda for r in a}) == len(a)
    per = {}
    for r in a:
        assert truth[r.num_cda] == (r.family, r.valor_saldo)
        per[r.family] = per.get(r.family, 0) + 1
    for fam, n in sizes.items():
        k, f = per.get(fam, 0), 0.01
        assert abs(k - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1


@pytest.mark.parametrize("sf", [SF, "odd"])
def test_codebtor_groups_match_union_find(spark, sf):
    feed_dir = data_dir(sf)
    wh = jobs.from_feeds(spark, feed_dir)
    pairs = wh.bridge_pairs.collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_cert = {}
    for p in pairs:
        by_cert.setdefault(p.fk_cda, []).append(p.fk_devedor)
        find(p.fk_devedor)
    for debtors in by_cert.values():
        for d in debtors[1:]:
            ra, rb = find(debtors[0]), find(d)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for d in parent:
        comp.setdefault(find(d), []).append(d)
    certs = {}
    for c, debtors in by_cert.items():
        certs.setdefault(find(debtors[0]), set()).add(c)
    out = {r.id_devedor: r for r in jobs.codebtor_groups(spark, feed_dir).collect()}
    assert set(out) == set(parent)
    for root, members in comp.items():
        for d in members:
            assert out[d].group_id == min(members)
            assert out[d].group_size == len(members)
            assert out[d].group_certificates == len(certs[root])


@pytest.mark.parametrize("sf", [SF, "odd"])
def test_entity_resolution_covers_every_record(spark, sf):
    feed_dir = data_dir(sf)
    out = jobs.debtor_entity_resolution(spark, feed_dir).collect()
    keys = [(r.kind, r.idPessoa) for r in out]
    assert len(keys) == len(set(keys))
    parties = {}
    for r in out:
        parties.setdefault(r.party_id, []).append(r)
    for pid, members in parties.items():
        assert all(m.party_records == len(members) for m in members)
        assert pid in {f"{m.kind}:{m.idPessoa}" for m in members}


def test_propensity_model_auc(spark, feed_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    wh = jobs.from_feeds(spark, feed_dir)
    labels = wh.fact.join(wh.statuses.select(F.col("id_situacao").alias("fk_situacao"), "status_group"),
                          "fk_situacao").select(
        "num_cda", F.when(F.col("status_group") == "Quitada", 1.0).otherwise(0.0).alias("label"))
    scored = jobs.payment_propensity_model(spark, feed_dir)
    held = labels.where(F.col("num_cda") % 5 == 0)
    assert scored.count() == held.count()
    joined = scored.join(labels, "num_cda")
    assert joined.where((F.col("p_paid") < 0) | (F.col("p_paid") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_paid", labelCol="label").evaluate(joined)
    assert auc >= 0.62, auc


def test_imputation_fills_and_keeps(spark, feed_dir):
    wh = jobs.from_feeds(spark, feed_dir)
    given = {r.num_cda: r.prob_recuperacao for r in wh.fact.select("num_cda", "prob_recuperacao").collect()}
    out = jobs.recovery_score_imputation(spark, feed_dir).collect()
    assert len(out) == len(given)
    for r in out:
        assert r.prob_recuperacao is not None
        if given[r.num_cda] is not None:
            assert r.prob_recuperacao == given[r.num_cda] and not r.imputed
        else:
            assert r.imputed and 0.0 <= r.prob_recuperacao <= 1.0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_merge_equals_full_rebuild(spark, sf):
    feed_dir = data_dir(sf)
    merged = jobs.merge_certificate_delivery(spark, feed_dir)
    full = jobs.from_feeds(spark, feed_dir).fact
    assert merged.count() == full.count()
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


def test_export_to_embedded_database(spark, feed_dir):
    wh = jobs.from_feeds(spark, feed_dir)
    expected = {"dim_naturezas": wh.dim_debt_types.count(), "dim_situacoes": wh.dim_statuses.count(),
                "dim_devedores": wh.dim_debtors.count(), "fatos_cdas": wh.fact.count(),
                "jun_cdas_devedores": wh.bridge_pairs.count()}
    got = {r.table_name: r.row_count for r in jobs.export_tables_to_database(spark, feed_dir).collect()}
    assert got == expected


def test_debtor_details_json_records(spark, feed_dir):
    import json

    rows = {(r.name, r.tipo_pessoa, r.CPF_CNPJ) for r in jobs.debtor_details(spark, feed_dir).collect()}
    recs = [json.loads(r.record) for r in jobs.debtor_details_json(spark, feed_dir).collect()]
    assert all(set(rec) == {"name", "tipo_pessoa", "CPF/CNPJ"} for rec in recs)
    assert {(r["name"], r["tipo_pessoa"], r["CPF/CNPJ"]) for r in recs} == rows
    assert len(recs) == len(rows)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_csv_roundtrip_equals_feed(spark, sf):
    feed_dir = data_dir(sf)
    back = jobs.csv_feed_roundtrip(spark, feed_dir)
    original = jobs.Feeds(spark, feed_dir).certificates.withColumn(
        "datCadastramento", F.when(F.col("datCadastramento") != "", F.col("datCadastramento")))
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_feed_null_profile_brute_force(spark, sf):
    import os
    import re

    import pyarrow.parquet as pq

    from arrears.schemas import FEEDS

    feed_dir = data_dir(sf)
    got = {(r.feed, r.column_name): (r.rows, r.nulls, r.empty, r.distinct_values)
           for r in jobs.feed_null_profile(spark, feed_dir).collect()}
    expected = {}
    for feed in FEEDS:
        table = pq.read_table(os.path.join(feed_dir, f"{feed}.parquet"))
        for name in table.column_names:
            values = table.column(name).to_pylist()
            present = [v for v in values if v is not None]
            texts = [v for v in present if isinstance(v, str)]
            blank = sum(1 for v in texts if re.fullmatch(r"[ \t\n\x0b\f\r]*", v))
            expected[(feed, name)] = (len(values), len(values) - len(present), blank, len(set(present)))
    assert got == expected


def test_result_contract_check_flags(spark, feed_dir):
    rows = jobs.result_contract_check(spark, feed_dir).collect()
    optional = {(r.query, r.field) for r in rows if not r.required}
    assert optional == {("search_certificates", "score"), ("debtor_details", "CPF_CNPJ")}
    assert all(r.null_rows == 0 for r in rows if r.required)
    assert any(r.null_rows > 0 for r in rows if not r.required)
    assert len({r.query for r in rows}) == 7
