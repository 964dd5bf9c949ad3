"""Lookups and search with parameters, checked against brute force over the built tables."""

import re

import pytest

from arrears import jobs
from arrears.functions.text import fold_text
from arrears.plans import reports
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables(spark):
    wh = jobs.from_feeds(spark, data_dir("sf0.01"))
    fact = [r.asDict() for r in wh.fact.collect()]
    types = {r.id_natureza: r.descricao_natureza for r in wh.dim_debt_types.collect()}
    statuses = {r.id_situacao: r.descricao_situacao for r in wh.dim_statuses.collect()}
    debtors = {r.id_devedor: r.asDict() for r in wh.dim_debtors.collect()}
    pairs = [(r.fk_cda, r.fk_devedor) for r in wh.bridge_pairs.collect()]
    return wh, fact, types, statuses, debtors, pairs


@pytest.mark.parametrize("args", [
    {"minAno": 2010, "maxAno": 2015, "sort_by": "valor", "sort_order": "desc", "skip": 10, "limit": 25},
    {"minSaldo": 0, "maxSaldo": 1000.5, "natureza": "multa", "sort_by": "ano", "sort_order": "desc"},
    {"natureza": "i_s", "agrupamento_situacao": 21, "limit": 500},
    {"numCDA": "20000000035"},
])
def test_search_matches_brute_force(tables, args):
    wh, fact, types, _, _, _ = tables
    rows = reports.search_certificates(wh, as_of_year=2030, **args).collect()
    keep = []
    for f in fact:
        if args.get("numCDA") and str(f["num_cda"]) != args["numCDA"]:
            continue
        if "minSaldo" in args and f["valor_saldo"] < args["minSaldo"]:
            continue
        if "maxSaldo" in args and float(f["valor_saldo"]) > args["maxSaldo"]:
            continue
        if "minAno" in args and f["ano_inscricao"] < args["minAno"]:
            continue
        if "maxAno" in args and f["ano_inscricao"] > args["maxAno"]:
            continue
        if "agrupamento_situacao" in args and f["fk_situacao"] != args["agrupamento_situacao"]:
            continue
        name = types[f["fk_natureza"]]
        if "natureza" in args:
            pattern = ".*" + "".join(".*" if c == "%" else "." if c == "_" else re.escape(c)
                                     for c in fold_text(args["natureza"])) + ".*"
            if not re.fullmatch(pattern, fold_text(name), re.S):
                continue
        keep.append(f)
    key = "ano_inscricao" if args.get("sort_by", "ano") == "ano" else "valor_saldo"
    desc = args.get("sort_order", "asc") == "desc"
    keep.sort(key=lambda f: f["num_cda"])
    keep.sort(key=lambda f: f[key], reverse=desc)
    skip, limit = args.get("skip", 0), args.get("limit", 100)
    expected = [str(f["num_cda"]) for f in keep[skip:skip + limit]]
    assert [r.numCDA for r in rows] == expected
    for r in rows:
        assert r.qtde_anos_idade_cda == 2030 - next(f["ano_inscricao"] for f in keep if str(f["num_cda"]) == r.numCDA)


def test_debtor_and_certificate_lookups(tables):
    wh, fact, types, statuses, debtors, pairs = tables
    by_num = {f["num_cda"]: f for f in fact}
    debtor = max({d for _, d in pairs}, key=lambda d: (sum(1 for _, x in pairs if x == d), -d))
    got = sorted(r.num_cda for r in reports.debtor_certificate_list(wh, debtor).collect())
    assert got == sorted(c for c, d in pairs if d == debtor)
    assert reports.debtor_certificate_list(wh, -1).count() == 0

    multi = max({c for c, _ in pairs}, key=lambda c: (sum(1 for x, _ in pairs if x == c), -c))
    rows = reports.certificate_detail(wh, multi).collect()
    assert sorted(r.id_devedor for r in rows) == sorted(d for c, d in pairs if c == multi)
    for r in rows:
        assert r.natureza == types[by_num[multi]["fk_natureza"]]
        assert r.situacao == statuses[by_num[multi]["fk_situacao"]]
        assert r.nome == debtors[r.id_devedor]["nome"]
    lonely = next(f["num_cda"] for f in fact if f["num_cda"] not in {c for c, _ in pairs})
    (row,) = reports.certificate_detail(wh, lonely).collect()
    assert row.id_devedor is None and row.nome is None
    assert reports.certificate_detail(wh, -5).count() == 0


def test_lookup_of_a_certificate_filters_the_feeds(spark, monkeypatch, scratch_dir):
    monkeypatch.setattr(jobs, "default_target", lambda spark, feed_dir: scratch_dir)
    found = jobs.certificate_detail(spark, data_dir("sf0.001"))
    (number,) = {r.num_cda for r in found.collect()}
    plan = found._jdf.queryExecution().sparkPlan().toString()
    # The certificate, its score, its links and the certificate behind the links.
    assert plan.count(f"EqualTo(numCDA,{number})") >= 4


def test_links_are_matched_without_scores(spark, monkeypatch, scratch_dir):
    monkeypatch.setattr(jobs, "default_target", lambda spark, feed_dir: scratch_dir)
    wh = jobs.warehouse(spark, data_dir("sf0.001"))
    assert not [f for f in reports.debtor_exposure(wh).inputFiles() if "score_feed" in f]


def test_reports_share_a_stored_fact(spark, monkeypatch, scratch_dir):
    monkeypatch.setattr(jobs, "default_target", lambda spark, feed_dir: scratch_dir)
    wh = jobs.warehouse(spark, data_dir("sf0.001")).with_stored_fact()
    for report in (reports.search_rows, reports.debtor_details, reports.status_distribution, reports.cumulative_balance_curve):
        assert not [f for f in report(wh).inputFiles() if "certificate_feed" in f or "score_feed" in f]
