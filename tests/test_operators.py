"""Reusable predicates, ordering and shaping."""

import pytest
from pyspark.sql import functions as F

from arrears.functions import predicates as P
from arrears.operators.ordering import by_label, paginate, sort_by_choice
from arrears.operators.shaping import conditional_share, fill_missing, percent_of_total, pivot_wide, running_sum


@pytest.fixture
def names(spark):
    # Made-up labels for the test.
    return spark.createDataFrame(
        [(1, "Ágil", 5), (2, "agil", 3), (3, "Beta", 0), (4, "cobra", 7), (5, None, 1)], "id int, name string, v int")


def test_predicates(names):
    assert names.where(P.all_of([P.equals("id", 2), None])).count() == 1
    assert names.where(P.all_of([])).count() == 5
    assert names.where(P.in_range("v", 0, 3)).count() == 3
    assert names.where(P.in_range("v", 0, None)).count() == 5
    with pytest.raises(ValueError):
        P.in_range("v", 4, 3)
    assert names.where(P.contains_folded("name", "AGI")).count() == 2
    assert names.where(P.starts_with_any("name", ["b", "CO"])).count() == 2
    assert names.where(P.one_of("name", ["AGIL"], folded=True)).count() == 2


def test_ordering(names):
    ordered = [r.id for r in sort_by_choice(names, {"valor": "v"}, "valor", "desc", "id").collect()]
    assert ordered == [4, 1, 2, 5, 3]
    labels = [r.name for r in names.where(F.col("name").isNotNull()).orderBy(by_label("name"), "id").collect()]
    assert labels[:2] == ["Ágil", "agil"] and labels[2:] == ["Beta", "cobra"]
    assert [r.id for r in paginate(names, ["id"], 1, 2).collect()] == [2, 3]
    with pytest.raises(ValueError):
        paginate(names, ["id"], -1, 2)
    with pytest.raises(ValueError):
        sort_by_choice(names, {"valor": "v"}, "id", "asc", "id")


def test_shaping(spark):
    df = spark.createDataFrame([("a", 1, 2.0), ("a", 2, 6.0), ("b", 1, 0.0)], "g string, k int, x double")
    got = {(r.g, r.k): (r.cum, r.pct) for r in df.select(
        "g", "k", running_sum("x", ["g"], ["k"]).alias("cum"), percent_of_total(F.col("x"), "x", ["g"]).alias("pct")
    ).collect()}
    assert got == {("a", 1): (2.0, 25.0), ("a", 2): (8.0, 75.0), ("b", 1): (0.0, None)}
    wide = fill_missing(pivot_wide(df, "k", "g", "x", ["a", "b", "c"]), ["a", "b", "c"])
    assert sorted(map(tuple, wide.select("k", "a", "b", "c").collect())) == [(1, 2.0, 0.0, 0.0), (2, 6.0, 0.0, 0.0)]
    shares = conditional_share(df, ["g"], {"big": F.col("x") > 1}).collect()
    assert sorted(map(tuple, shares)) == [("a", 100.0), ("b", 0.0)]


def test_union_with_precedence_and_append(spark, scratch_dir):
    from arrears.operators.dedup import union_with_precedence
    from arrears.plans.load import append_rows
    from arrears.schemas import WAREHOUSE

    # Made-up debtors: the earlier frame wins a shared id.
    pf = spark.createDataFrame([(7, "Ana", None, "PF")], "id_devedor long, nome string, cpf_cnpj string, tipo_pessoa string")
    pj = spark.createDataFrame([(7, "Acme", None, "PJ"), (8, "Beta", "1", "PJ")], pf.schema)
    dim = union_with_precedence([pf, pj], ["id_devedor"])
    assert sorted((r.id_devedor, r.tipo_pessoa) for r in dim.collect()) == [(7, "PF"), (8, "PJ")]
    path = scratch_dir + "/dim"
    append_rows(dim, path, WAREHOUSE["dim_devedores"])
    append_rows(dim.select("tipo_pessoa", "nome", "id_devedor", "cpf_cnpj"), path, WAREHOUSE["dim_devedores"])
    assert spark.read.parquet(path).count() == 4


def test_quality_checks_report_violations(spark):
    from arrears.operators.quality import check_foreign_key, check_not_null, check_unique, check_width

    # Made-up rows with a repeated key, a NULL, a long text and an orphan.
    df = spark.createDataFrame([(1, "a", 10), (1, "bb", None), (2, None, 99)], "k int, t string, fk int")
    parent = spark.createDataFrame([(10,)], "id int")
    assert [(r.value, r.rows) for r in check_unique(df, ["k"]).collect()] == [("1", 2)]
    assert sorted((r.rule, r.rows) for r in check_not_null(df, ["t", "fk", "k"]).collect()) == [
        ("not_null:fk", 1), ("not_null:t", 1)]
    assert [(r.value, r.rows) for r in check_width(df, {"t": 1}).collect()] == [("bb", 1)]
    orphans = [(r.value, r.rows) for r in check_foreign_key(df, "fk", parent, "id").collect()]
    assert sorted(orphans, key=str) == [("99", 1), (None, 1)]


def test_command_line_writes_a_job_result(spark, scratch_dir):
    from arrears.__main__ import available_jobs, main
    from tests.conftest import data_dir

    assert "build_warehouse" in available_jobs() and "warehouse" not in available_jobs()
    out = scratch_dir + "/regs"
    main(["registrations_by_year", data_dir("sf0.001"), "--output", out, "--format", "json"])
    written = {r.ano: r.Quantidade for r in spark.read.json(out).collect()}
    from arrears import jobs
    assert written == {r.ano: r.Quantidade for r in jobs.registrations_by_year(spark, data_dir("sf0.001")).collect()}
