"""Clearance of taxpayers and the copy without personal data."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from arrears import jobs
from arrears.plans import taxpayers
from arrears.plans.warehouse import Warehouse
from arrears.schemas import WAREHOUSE, WAREHOUSE_ORDER
from arrears.sources.lasting import LastingTables
from tests.conftest import data_dir
from tests.feeds import cert, make_feeds


def test_clearance_joins_ids_of_one_taxpayer(spark):
    # Made-up people: 1, 2 and 3 write one tax id in three ways; 9 is a person's id before it is a company's.
    people = [(1, 1, "Ana", "012.345.678-90"), (2, 2, "Ana B", "1234567890"), (3, 3, "A. B.", "0012345678 90"),
              (4, 4, "Rui", "5"), (5, 5, "Eva", None), (6, 6, "Ivo", "000.0"), (7, 9, "Lia", "77"), (8, 1, "later", "5")]
    companies = [(1, 9, "Shadowed", "88"), (2, 10, "Acme", "5")]
    certificates = [cert(1, 1, "10.50"), cert(2, 2, "1.00"), cert(3, 3, "4.00", status=13), cert(4, 4, "-1.00"), cert(5, 5, "2.00", status=1)]
    links = [(1, 1, "x"), (1, 2, "x"), (1, 2, "y"), (2, 3, "x"), (3, 4, "x"), (4, 4, "x"), (5, 10, "x"), (5, 5, "x")]
    feeds = make_feeds(spark, certificates=certificates, links=links, individuals=people, companies=companies)
    found = {(r.tipo_pessoa, r.tax_id): tuple(r)[2:] for r in taxpayers.tax_clearance_register(Warehouse.from_feeds(feeds), feeds).collect()}
    assert found == {
        ("PF", "01234567890"): (3, 2, Decimal("11.50"), False),
        ("PF", "00000000005"): (1, 0, Decimal("0.00"), True),
        ("PF", "00000000077"): (1, 0, Decimal("0.00"), True),
        ("PJ", "00000000000005"): (1, 1, Decimal("2.00"), False),
    }


def test_pseudonyms_are_distinct_and_depend_on_the_secret(spark):
    ids = spark.range(20_000).select(F.explode(F.array("id", -F.col("id") - 1, F.col("id") * F.lit(1 << 40))).alias("id")).distinct()
    masked = ids.select("id", taxpayers.pseudonym("id", "a").alias("a"), taxpayers.pseudonym("id", "b").alias("b"))
    total, first, second, same = masked.agg(
        F.count("a"), F.count_distinct("a"), F.count_distinct("b"), F.count_if((F.col("a") == F.col("b")) | (F.col("a") == F.col("id")))).first()
    assert total == first == second == ids.count() and same == 0
    assert spark.range(1).select(taxpayers.pseudonym(F.lit(None).cast("long"), "a")).first()[0] is None
    with pytest.raises(ValueError):
        taxpayers.pseudonym("id", "")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_masked_copy_keeps_figures_and_drops_personal_data(spark, scratch_dir, sf):
    feed_dir = data_dir(sf)
    found = jobs.masked_warehouse_copy(spark, feed_dir, "a secret", scratch_dir).collect()
    expected = jobs.debtor_exposure(spark, feed_dir)
    names = {r.id_devedor: r.p for r in expected.select("id_devedor", taxpayers.pseudonym("id_devedor", "a secret").alias("p")).collect()}
    assert sorted(map(tuple, found)) == sorted((names[r[0]], *r[1:]) for r in expected.collect())
    tables = LastingTables(spark, scratch_dir)
    copy = {name: tables.read(tables.current(), name, WAREHOUSE[name]) for name in WAREHOUSE_ORDER}
    assert copy["dim_devedores"].where("cpf_cnpj IS NOT NULL OR nome <> CAST(id_devedor AS STRING)").count() == 0
    wh = jobs.from_feeds(spark, feed_dir)
    for name, table in (("fatos_cdas", wh.fact), ("dim_naturezas", wh.dim_debt_types), ("dim_situacoes", wh.dim_statuses)):
        assert sorted(map(repr, copy[name].collect())) == sorted(map(repr, table.collect()))
    pairs = copy["jun_cdas_devedores"].orderBy("fk_cda", "fk_devedor").collect()
    assert [r.id_juncao for r in pairs] == list(range(1, wh.bridge_pairs.count() + 1))


def test_profile_of_empty_feeds_and_both_zeros(spark):
    from arrears.plans.audit import feed_null_profile

    feeds = make_feeds(spark, scores=[(1, 1, 0.0, " "), (2, 2, -0.0, ""), (3, 3, None, "m")])
    found = {(r.feed, r.column_name): tuple(r)[2:] for r in feed_null_profile(feeds).collect()}
    assert found["score_feed", "probRecuperacao"] == (3, 1, 0, 1)
    assert found["score_feed", "versaoModelo"] == (3, 0, 2, 3)
    assert found["company_feed", "descNome"] == (0, 0, 0, 0)
