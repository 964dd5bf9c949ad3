"""Hand-computed cases for cleansing, classification and the public queries."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from arrears.functions.text import fold, status_group, tax_family
from arrears.operators.ranking import equal_count_bucket, rank_within_groups
from arrears.plans import load, reports
from arrears.plans.reports import SearchArgumentError
from tests.feeds import cert, make_feeds, make_warehouse


def test_keep_first_before_sign_filter(spark):
    wh = make_warehouse(spark, certificates=[cert(1, 1, "-5"), cert(2, 1, "10"), cert(3, 2, "0"), cert(4, 2, "7")])
    assert [(r.num_cda, r.valor_saldo) for r in wh.fact.collect()] == [(2, Decimal("0.00"))]


def test_repeated_tax_ids_are_blanked_after_first_holder(spark):
    wh = make_warehouse(spark, individuals=[
        (1, 1, "A", "11"), (2, 1, "A2", "22"), (3, 2, "B", "22"), (4, 3, "C", "011"), (5, 4, "D", None), (6, 5, "E", None)])
    got = sorted((r.idPessoa, r.numCPF) for r in wh.staged_individuals.collect())
    assert got == [(1, "11"), (2, "22"), (3, None), (4, None), (5, None)]


def test_individual_wins_id_clash(spark):
    wh = make_warehouse(spark, individuals=[(1, 7, "Ana", None)], companies=[(1, 7, "Acme", None)])
    assert [(r.id_devedor, r.tipo_pessoa) for r in wh.dim_debtors.collect()] == [(7, "PF")]


def test_debt_types_merge_by_exact_name_in_file_order(spark):
    feeds = make_feeds(spark, debt_types=[(1, 9, "B", None), (2, 2, "A", None), (3, 5, "B", None), (4, 0, "b", None)])
    from arrears.plans.staging import debt_type_crosswalk, stage_debt_types
    assert sorted(tuple(r) for r in stage_debt_types(feeds.debt_types).collect()) == [(1, "B"), (2, "A"), (3, "b")]
    assert sorted(tuple(r) for r in debt_type_crosswalk(feeds.debt_types).collect()) == [(0, 3), (2, 2), (5, 1), (9, 1)]


def test_dates_are_parsed_strictly_and_floored(spark):
    dates = ["1979-12-31 23:59:59", "1980-06-01", "2020-02-30", "junk", None, "2021-03-04T05:06:07.250"]
    wh = make_warehouse(spark, certificates=[cert(i, i, date=d) for i, d in enumerate(dates)])
    got = {r.numCDA: r.datCadastramento for r in wh.staged_certificates.collect()}
    assert got == {0: datetime.datetime(1980, 1, 1), 1: datetime.datetime(1980, 6, 1), 2: None, 3: None, 4: None,
                   5: datetime.datetime(2021, 3, 4, 5, 6, 7, 250000)}


def test_balances_round_half_away_from_zero_before_the_sign_filter(spark):
    wh = make_warehouse(spark, certificates=[cert(1, 1, "-0.004"), cert(2, 2, "-0.005"), cert(3, 3, "1.005")])
    assert sorted((r.num_cda, r.valor_saldo) for r in wh.fact.collect()) == [(1, Decimal("0.00")), (3, Decimal("1.01"))]


def test_fold_and_classification(spark):
    names = ["MULTA/RESSARCIMENTO TCM", "ISS - Multa Formal", "IVVC - Multa Formal", " ISS", "Taxa de Inspeção",
             "Taxa de Inspeção", "itbi"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(tax_family("n")).collect()]
    assert got == ["Multas", "ISS", None, None, "Taxas", "Taxas", "ITBI"]
    folded = [r[0] for r in df.select(fold("n")).collect()]
    assert folded[4] == folded[5] == "taxa de inspecao"
    statuses = spark.createDataFrame([(s,) for s in ["COBRANÇA JUDICIAL", "Leilão", "Parcelada com Garantia",
                                                      "Migracao Cancelamento", "paga parcial", "Inscrita"]], "s string")
    assert [r[0] for r in statuses.select(status_group("s")).collect()] == [
        "Em cobranca", "Em cobranca", None, "Cancelada", "Quitada", None]


def test_search_contains_ignores_case_and_accents(spark):
    wh = make_warehouse(spark, debt_types=[(1, 1, "Taxa de Inspeção Sanitária", None), (2, 2, "ITBI", None)],
                        certificates=[cert(1, 1, type_id=1), cert(2, 2, type_id=2)])
    for text in ["INSPECAO", "i_s"]:
        rows = reports.search_certificates(wh, natureza=text).collect()
        assert [r.natureza for r in rows] == ["Taxa de Inspeção Sanitária"]


def test_search_sort_ties_page_and_age(spark):
    wh = make_warehouse(spark, certificates=[cert(1, 3), cert(2, 1), cert(3, 2)])
    rows = reports.search_certificates(wh, skip=1, limit=1, as_of_year=2025).collect()
    assert [r.numCDA for r in rows] == ["2"]
    assert rows[0].qtde_anos_idade_cda == 5 and rows[0].score is None
    assert reports.search_certificates(wh, numCDA="abc").count() == 0
    assert [r.numCDA for r in reports.search_certificates(wh, numCDA="3").collect()] == ["3"]


@pytest.mark.parametrize("kwargs", [
    {"minSaldo": 2, "maxSaldo": 1}, {"minAno": 2021, "maxAno": 2020}, {"sort_by": "x"},
    {"sort_order": "up"}, {"skip": -1}, {"limit": 0},
])
def test_search_rejects_bad_arguments_before_reading(spark, kwargs):
    from arrears.plans.warehouse import Warehouse
    with pytest.raises(SearchArgumentError):
        reports.search_certificates(Warehouse(), **kwargs)


def test_debtor_details_distinct_triples(spark):
    wh = make_warehouse(spark, certificates=[cert(1, 1)], links=[(1, 10, "D"), (1, 11, "D")],
                        individuals=[(1, 10, "Ana", None), (2, 11, "Ana", None), (3, 12, "Bia", None)])
    assert [tuple(r) for r in reports.debtor_details(wh).collect()] == [("Ana", "PF", None)]
    assert reports.debtor_details(wh, 12).count() == 0


def test_status_shares(spark):
    wh = make_warehouse(spark, certificates=[cert(1, 1, status=3), cert(2, 2, status=13), cert(3, 3, status=1)])
    (row,) = reports.status_distribution(wh).collect()
    assert (row.Em_cobranca, row.Cancelada, row.Quitada) == (33.33333, 0.0, 33.33333)


def _curve(spark, iptu, iss=(), taxas=()):
    certs = [cert(i, i, str(v), type_id=1) for i, v in enumerate(iptu)]
    certs += [cert(1000 + i, 1000 + i, str(v), type_id=2) for i, v in enumerate(iss)]
    certs += [cert(2000 + i, 2000 + i, str(v), type_id=3) for i, v in enumerate(taxas)]
    wh = make_warehouse(spark, certificates=certs, debt_types=[(1, 1, "IPTU", None), (2, 2, "ISS", None),
                                                                 (3, 3, "Taxa X", None)])
    return {r.Percentual: r for r in reports.cumulative_balance_curve(wh).collect()}


def test_curve_points(spark):
    curve = _curve(spark, range(1, 201))
    got = {p: round(curve[p].IPTU, 6) for p in [1, 5, 10, 50, 100]}
    assert got == {1: 0.014925, 5: 0.273632, 10: 1.044776, 50: 25.124378, 100: 100.0}


def test_curve_small_family_and_zero_total(spark):
    curve = _curve(spark, range(1, 201), iss=[10, 20, 30, 40, 100], taxas=[0, 0, 0])
    assert curve[1].ISS == 5.0 and curve[5].ISS == 100.0 and curve[10].ISS == 0.0
    assert all(r.Taxas == 0.0 for r in curve.values())
    only_small = _curve(spark, [], iss=[10, 20, 30, 40, 100])
    assert sorted(only_small) == [1, 5]
    assert _curve(spark, [], taxas=[0, 0, 0]) == {}


def test_bridge_keeps_valid_distinct_pairs(spark):
    wh = make_warehouse(spark, certificates=[cert(1, 1)], links=[(1, 1, "D"), (1, 1, "C"), (1, 99, "D"), (9, 1, "D")],
                        individuals=[(1, 1, "Ana", None)])
    assert [tuple(r) for r in wh.bridge.collect()] == [(1, 1, 1)]


@pytest.mark.parametrize("n", [1, 7, 99, 100, 101, 250, 1234])
def test_distributed_rank_matches_ntile(spark, n):
    df = spark.range(n).select((F.col("id") % 2).alias("g"), ((F.col("id") * 7919) % 1009).alias("v"), "id")
    fast = rank_within_groups(df, ["g"], ["v", "id"], "r", "n", single_task_max_rows=0)
    got = fast.select("id", equal_count_bucket(F.col("r"), F.col("n")).alias("b"))
    from pyspark.sql import Window
    ref = df.select("id", F.ntile(100).over(Window.partitionBy("g").orderBy("v", "id")).alias("b"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, ref.collect()))


def test_load_fails_without_commit_on_violations(spark, scratch_dir):
    bad_tax = make_feeds(spark, individuals=[(1, 1, "Ana", "123")], companies=[(1, 2, "Acme", "123")])
    with pytest.raises(load.LoadError):
        load.run_load(spark, bad_tax, scratch_dir + "/a")
    assert load.TableStore(spark, scratch_dir + "/a").latest_commit() is None
    unknown_type = make_feeds(spark, certificates=[cert(1, 1, type_id=4)])
    with pytest.raises(load.LoadError):
        load.run_load(spark, unknown_type, scratch_dir + "/b")
    unknown_status = make_feeds(spark, certificates=[cert(1, 1, status=777)])
    with pytest.raises(load.LoadError):
        load.run_load(spark, unknown_status, scratch_dir + "/c")
