"""The whole load: counts, refusal on violations, resume after a stop, empty tables."""


from arrears import jobs
from arrears.plans import load
from arrears.plans.sql import reference_sql
from arrears.schemas import STAGING_ORDER, WAREHOUSE_ORDER
from tests.compare import duckdb_rows
from tests.conftest import data_dir

BUILDER_OF = {
    "cda": "stage_certificates", "naturezas_divida": "stage_debt_types", "situacoes_cda": "stage_statuses",
    "probabilidades": "stage_scores", "cda_devedores": "stage_links", "devedores_pf": "stage_individuals",
    "devedores_pj": "stage_companies", "dim_naturezas": "build_dim_debt_types", "dim_situacoes": "build_dim_statuses",
    "dim_devedores": "build_dim_debtors", "fatos_cdas": "build_fact_certificates",
    "jun_cdas_devedores": "build_debtor_bridge",
}


def test_build_counts_and_resume(spark, scratch_dir):
    feed_dir = data_dir("sf0.01")
    target = scratch_dir + "/wh"
    # A stopped earlier run: half of the tables written, no commit record.
    store = load.TableStore(spark, target)
    wh = jobs.from_feeds(spark, feed_dir)
    store.write(wh.staged_links, "00000000T000000000000-stopped", "staging", "cda_devedores")
    assert store.latest_commit() is None

    counts = {r.table_name: r.row_count for r in jobs.resume_warehouse_load(spark, feed_dir, target).collect()}
    assert list(counts) == STAGING_ORDER + WAREHOUSE_ORDER
    for table, builder in BUILDER_OF.items():
        _, rows = duckdb_rows(feed_dir, reference_sql(builder))
        assert counts[table] == len(rows), table
    again = {r.table_name: r.row_count for r in jobs.resume_warehouse_load(spark, feed_dir, target).collect()}
    assert again == counts
    stored = load.committed_warehouse(spark, target)
    assert stored.fact.count() == counts["fatos_cdas"]
    assert stored.bridge.count() == counts["jun_cdas_devedores"]


def test_create_empty_tables_is_idempotent(spark, scratch_dir):
    feed_dir = data_dir("sf0.001")
    # Other tests point the same names to their loads; dropping such a name leaves the load's files.
    for layer, name, _ in load.TABLE_LAYERS:
        spark.sql(f"DROP TABLE IF EXISTS {layer}.{name}")
    first = sorted(map(tuple, jobs.create_empty_tables(spark, feed_dir, scratch_dir).collect()))
    second = sorted(map(tuple, jobs.create_empty_tables(spark, feed_dir, scratch_dir).collect()))
    assert first == second
    assert len({t for t, *_ in first}) == 12
    assert ("fatos_cdas", "valor_saldo", "decimal(15,2)", 5) in first
    assert spark.table("warehouse.fatos_cdas").count() == 0


def test_builders_refuse_bad_feeds(spark, scratch_dir):
    import pytest

    from arrears.plans.staging import DuplicateKeyError
    from arrears.schemas import FEEDS
    from tests.feeds import STATUSES, cert

    # Made-up feeds: a status code delivered twice, and two debtors sharing one tax id.
    rows = {
        "certificate_feed": [cert(1, 1)],
        "score_feed": [], "debtor_link_feed": [],
        "individual_feed": [(1, 1, "Ana", "123")],
        "company_feed": [(1, 2, "Acme", "123")],
        "debt_type_feed": [(1, 1, "IPTU", None)],
        "status_feed": [(c, n, None, None, None, k) for c, n, k in STATUSES] + [(3, "Cobrança bis", None, None, None, "A")],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, FEEDS[name]).write.parquet(f"{scratch_dir}/{name}.parquet")
    with pytest.raises(DuplicateKeyError):
        jobs.stage_statuses(spark, scratch_dir, target=scratch_dir + "/out")
    with pytest.raises(load.LoadError):
        jobs.build_dim_debtors(spark, scratch_dir, target=scratch_dir + "/out")
    with pytest.raises(load.LoadError):
        jobs.build_warehouse(spark, scratch_dir, target=scratch_dir + "/wh")
    assert load.TableStore(spark, scratch_dir + "/wh").latest_commit() is None


def test_tasks_of_a_load_get_few_rows(spark, monkeypatch, scratch_dir):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    monkeypatch.setattr(load, "_load", lambda spark, feeds, target: spark.conf.get(size))
    assert load.run_load(spark, None, scratch_dir) == "8m"
    assert spark.conf.get(size) == before


def test_numbering_with_a_known_bound_runs_no_count(spark, monkeypatch):
    from pyspark.sql import DataFrame

    from arrears.operators.ranking import global_row_number

    rows = spark.range(50).withColumnRenamed("id", "n")
    monkeypatch.setattr(DataFrame, "first", lambda self: 1 / 0)
    numbered = global_row_number(rows, ["n"], upper_bound_rows=60, single_task_max_rows=10)
    assert sorted((r.n, r.row_no) for r in numbered.collect()) == [(i, i + 1) for i in range(50)]


def test_stored_fact_is_shuffled_once_and_sorted(spark):
    from arrears.plans.warehouse import build_fact, build_fact_in_order
    from arrears.schemas import STAGING
    from tests.feeds import cert, make_warehouse

    # Made up: certificates with a score, with an empty one, with none, and with a negative balance; a score without certificate.
    wh = make_warehouse(spark, certificates=[cert(1, 9), cert(2, 3), cert(3, 5), cert(4, 4, saldo="-1.00")],
                        scores=[(1, 3, 0.5, None), (2, 9, None, None), (3, 4, 0.7, None), (4, 8, 0.9, None)])
    certificates, scores = (spark.createDataFrame(df.collect(), STAGING[name])
                            for name, df in (("cda", wh.staged_certificates), ("probabilidades", wh.staged_scores)))
    fact = build_fact_in_order(certificates, scores, 3)
    assert fact._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    found = fact.collect()
    assert [(r.num_cda, r.prob_recuperacao) for r in found] == [(3, 0.5), (5, None), (9, None)]
    assert found == sorted(build_fact(certificates, scores).collect(), key=lambda r: r.num_cda)


def test_certificates_are_shuffled_as_dates_and_numbers(spark):
    from tests.feeds import make_warehouse

    plan = make_warehouse(spark).staged_certificates._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Exchange hashpartitioning(numCDA", 1)
    assert "RLIKE" in below and "RLIKE" not in above


def test_stored_tables_are_compressed_well(spark, scratch_dir):
    path = load.TableStore(spark, scratch_dir).write(spark.range(3), "00000000T000000000000-new", "staging", "numbers")
    assert all(".zstd." in file for file in spark.read.parquet(path).inputFiles())
