"""Edge cases of parsing, folding, rounding, paging, matching tax ids and arguments."""

import unicodedata

import pytest
from pyspark.sql import functions as F

from arrears import jobs
from arrears.functions.parsing import parse_registration_date, round_balance
from arrears.functions.text import fold, fold_text
from arrears.operators import ordering
from arrears.operators.shaping import percent
from arrears.plans.reports import SearchArgumentError


def test_a_line_break_ends_no_date_or_balance(spark):
    rows = spark.createDataFrame([("2020-01-01\n", "12.5\n"), ("2020-01-01", "12.5")], "d string, b string")
    found = rows.select(parse_registration_date("d").isNull().alias("d"), round_balance("b").isNull().alias("b")).collect()
    assert [tuple(r) for r in found] == [(True, True), (False, False)]


def test_names_of_any_script_match_themselves(spark):
    names = ["Ångstrom", "が", "가각", "Ω", "ऩ", "Çédille", unicodedata.normalize("NFD", "Ação が")]
    rows = spark.createDataFrame([(n,) for n in names], "n string").select("n", fold("n").alias("f")).collect()
    assert [r.f for r in rows] == [fold_text(r.n) for r in rows]
    assert [r.f for r in rows][:2] == ["angstrom", "か"]


def test_shares_are_rounded_once(spark):
    rows = spark.createDataFrame([(29956, 30001), (1, 3), (2, 3), (0, 5), (7, 7), (1, 2_000_000)], "a bigint, b bigint")
    found = [r[0] for r in rows.select(percent(F.col("a"), F.col("b"))).collect()]
    assert found == [99.85, 33.33333, 66.66667, 0.0, 100.0, 0.00005]


def test_large_pages_equal_slices_of_the_order(spark, monkeypatch):
    monkeypatch.setattr(ordering, "TOP_ROWS", 10)
    rows = spark.range(500).select((F.col("id") * 7 % 500).alias("id"))
    assert [r.id for r in ordering.paginate(rows, ["id"], 20, 300).collect()] == list(range(20, 320))


def test_search_refuses_arguments_before_it_looks_anything_up(spark):
    with pytest.raises(SearchArgumentError):
        jobs.search_certificates(spark, "/no/such/folder", sort_by="name")


def test_running_sums_over_ranges_equal_a_plain_window(spark):
    from arrears.operators.ranking import running_within_groups

    rows = spark.range(600).select((F.col("id") % 3).alias("g"), "id", (F.col("id") % 7).alias("v"))
    run = lambda limit: running_within_groups(rows, ["g"], ["id"], "v", "n", "s", partitions=5, single_task_max_rows=limit)
    assert sorted(run(0).select("g", "id", "n", "s").collect()) == sorted(run(1000).select("g", "id", "n", "s").collect())


def test_positions_take_their_filters_as_values(spark):
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    every = jobs.debtor_status_positions(spark, folder)
    taxes = jobs.debtor_status_positions(spark, folder, natureza="TAXA", minAno=2000, minSaldo=10.5)
    assert 0 < taxes.count() < every.count()
    assert jobs.debtor_status_positions(spark, folder, natureza="' OR 1=1 --").count() == 0
    with pytest.raises(SearchArgumentError):
        jobs.debtor_status_positions(spark, folder, minAno=3, maxAno=2)


def test_positions_read_the_loaded_tables_by_name(spark):
    from tests.conftest import data_dir

    spark.range(3).createOrReplaceTempView("fatos_cdas")  # A view of the caller's with a table's name.
    wh = jobs.from_feeds(spark, data_dir("sf0.001"))
    years = {r.num_cda: r.ano_inscricao for r in wh.fact.where("ano_inscricao BETWEEN 2005 AND 2015").collect()}
    expected = sum(r.fk_cda in years for r in wh.bridge_pairs.collect())
    positions = jobs.debtor_status_positions(spark, data_dir("sf0.001"), minAno=2005, maxAno=2015)
    assert sum(r.certificates for r in positions.collect()) == expected > 0
    assert spark.table("warehouse.fatos_cdas").count() == wh.fact.count()
    assert [t.name for t in spark.catalog.listTables() if t.isTemporary] == ["fatos_cdas"] and spark.table("fatos_cdas").count() == 3
    spark.catalog.dropTempView("fatos_cdas")
