"""One entry point per named job.

Every job takes the Spark session and the folder holding the seven feeds
(``<feed_dir>/<feed>.parquet``), plus its own optional parameters, and returns a
DataFrame.  Jobs that persist tables write under a target folder; by default
that is a sub-folder of the shared ``spark.checkpoint.dir`` keyed by the feed
folder, and every write goes to a new versioned folder (nothing is replaced in
place).
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.operators.quality import check_foreign_key, check_unique
from arrears.plans import analytics, approximate, audit, history, load, merge, portfolio, reports, taxpayers
from arrears.plans.warehouse import Warehouse
from arrears.schemas import FEEDS, STAGING, UNNEEDED, WAREHOUSE, WAREHOUSE_ORDER
from arrears.session import SMALL_TASKS, settings, work_dir
from arrears.sources import delivery
from arrears.sources.feeds import Feeds
from arrears.sources.lasting import LastingTables
from arrears.streaming import certificates as streaming_certificates
from arrears.streaming import deltas as streaming_deltas
from arrears.streaming import links as streaming_links


def default_target(spark: SparkSession, feed_dir: str) -> str:
    return work_dir(spark, "warehouse", feed_dir)


def warehouse(spark: SparkSession, feed_dir: str, target: str | None = None) -> Warehouse:
    """The star schema of these feeds for the reports.

    When a completed load of exactly these feed files (same names, sizes and
    modification times) exists at the target, the reports read its stored
    tables; otherwise the tables are built from the feeds inside the report's
    own plan.
    """
    feeds = Feeds(spark, feed_dir)
    stored = load.committed_warehouse(spark, target or default_target(spark, feed_dir), feeds)
    return stored if stored is not None else Warehouse.from_feeds(feeds)


def from_feeds(spark: SparkSession, feed_dir: str) -> Warehouse:
    """Tables built from the feeds (the builders never read a stored load)."""
    return Warehouse.from_feeds(Feeds(spark, feed_dir))


def _persist(spark: SparkSession, df: DataFrame, feed_dir: str, layer: str, name: str,
             target: str | None = None) -> DataFrame:
    """Writes one table into a new version folder and returns it read back."""
    root = target or default_target(spark, feed_dir)
    path = f"{root}/tables/{layer}/{name}/{load.new_load_id()}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _staged(spark, feed_dir, name, df, target=None):
    return _persist(spark, load.conform(df, STAGING[name]), feed_dir, "staging", name, target)


def _built(spark, feed_dir, name, df, target=None):
    return _persist(spark, load.conform(df, WAREHOUSE[name]), feed_dir, "warehouse", name, target)


# ---------------------------------------------------------------- staging
def stage_certificates(spark: SparkSession, feed_dir: str, target: str | None = None) -> DataFrame:
    """Certificates: first row per number, dates cleaned, balance in cents, canonical debt type."""
    return _staged(spark, feed_dir, "cda", from_feeds(spark, feed_dir).staged_certificates, target)


def stage_debt_types(spark: SparkSession, feed_dir: str, target: str | None = None) -> DataFrame:
    """Debt types merged by exact name and numbered by first appearance."""
    return _staged(spark, feed_dir, "naturezas_divida", from_feeds(spark, feed_dir).staged_debt_types, target)


def debt_type_crosswalk(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Old debt-type id to canonical id."""
    return from_feeds(spark, feed_dir).crosswalk


def stage_statuses(spark: SparkSession, feed_dir: str, target: str | None = None) -> DataFrame:
    """The status list; fails on a repeated status code."""
    return _staged(spark, feed_dir, "situacoes_cda", from_feeds(spark, feed_dir).staged_statuses, target)


def stage_scores(spark: SparkSession, feed_dir: str, target: str | None = None) -> DataFrame:
    """First recovery score per certificate number."""
    return _staged(spark, feed_dir, "probabilidades", from_feeds(spark, feed_dir).staged_scores, target)


def stage_links(spark: SparkSession, feed_dir: str, target: str | None = None) -> DataFrame:
    """Certificate-debtor links as delivered."""
    return _staged(spark, feed_dir, "cda_devedores", from_feeds(spark, feed_dir).staged_links, target)


def stage_individuals(spark: SparkSession, feed_dir: str, target: str | None = None) -> DataFrame:
    """Individual debtors: first row per id, repeated CPFs blanked."""
    return _staged(spark, feed_dir, "devedores_pf", from_feeds(spark, feed_dir).staged_individuals, target)


def stage_companies(spark: SparkSession, feed_dir: str, target: str | None = None) -> DataFrame:
    """Company debtors: first row per id, repeated CNPJs blanked."""
    return _staged(spark, feed_dir, "devedores_pj", from_feeds(spark, feed_dir).staged_companies, target)


# ---------------------------------------------------------------- star schema
def build_dim_debt_types(spark: SparkSession, feed_dir: str, target: str | None = None) -> DataFrame:
    return _built(spark, feed_dir, "dim_naturezas", from_feeds(spark, feed_dir).dim_debt_types, target)


def build_dim_statuses(spark: SparkSession, feed_dir: str, target: str | None = None) -> DataFrame:
    return _built(spark, feed_dir, "dim_situacoes", from_feeds(spark, feed_dir).dim_statuses, target)


def build_dim_debtors(spark: SparkSession, feed_dir: str, target: str | None = None) -> DataFrame:
    """Debtor dimension; fails when a non-null tax id appears twice."""
    # Checked as written, so that the table is computed once. A refused one stays unused in its own folder.
    dim = _built(spark, feed_dir, "dim_devedores", from_feeds(spark, feed_dir).dim_debtors, target)
    clashes = check_unique(dim, ["cpf_cnpj"], "dim_devedores").limit(5).collect()
    if clashes:
        raise load.LoadError(f"dim_devedores repeats tax ids: {[r.value for r in clashes]}")
    return dim


def build_fact_certificates(spark: SparkSession, feed_dir: str, target: str | None = None) -> DataFrame:
    """Certificate fact; fails when a debt type or status has no dimension row."""
    wh = from_feeds(spark, feed_dir)
    fact = _built(spark, feed_dir, "fatos_cdas", wh.fact, target)
    bad = check_foreign_key(fact, "fk_natureza", wh.dim_debt_types, "id_natureza", "fatos_cdas").unionByName(
        check_foreign_key(fact, "fk_situacao", wh.dim_statuses, "id_situacao", "fatos_cdas")
    ).limit(5).collect()
    if bad:
        raise load.LoadError(f"fatos_cdas has references without dimension rows: {[(r.rule, r.value) for r in bad]}")
    return fact


def build_debtor_bridge(spark: SparkSession, feed_dir: str, target: str | None = None) -> DataFrame:
    return _built(spark, feed_dir, "jun_cdas_devedores", from_feeds(spark, feed_dir).bridge, target)


# ---------------------------------------------------------------- the load
def build_warehouse(spark: SparkSession, feed_dir: str, target: str | None = None) -> DataFrame:
    """Whole load into a new load folder, published by a commit record written last."""
    return load.run_load(spark, Feeds(spark, feed_dir), target or default_target(spark, feed_dir))


def resume_warehouse_load(spark: SparkSession, feed_dir: str, target: str | None = None) -> DataFrame:
    """Loads only when the target has no completed load; otherwise reports the existing one."""
    return load.resume_load(spark, Feeds(spark, feed_dir), target or default_target(spark, feed_dir))


def load_warehouse_from_csv(spark: SparkSession, csv_dir: str, target: str | None = None) -> DataFrame:
    """Whole load from CSV feeds (``<csv_dir>/<feed>``) without line numbers, into the tables ``staging.*`` and ``warehouse.*``.

    On any violation the load fails and the tables stay as they were.
    """
    frames = {
        name: delivery.read_csv_feed(spark, f"{csv_dir}/{name}", schema, add_position="line_no" if "line_no" in schema.names else None,
                                     may_lack=UNNEEDED.get(name, ()))
        for name, schema in FEEDS.items()
    }
    root = target or default_target(spark, csv_dir)
    load.run_load(spark, Feeds.from_frames(spark, frames), root)
    return load.publish_by_name(spark, root)


def create_empty_tables(spark: SparkSession, feed_dir: str, target: str | None = None) -> DataFrame:
    """Creates the staging and warehouse namespaces and their empty typed tables."""
    return load.create_empty_tables(spark, target or default_target(spark, feed_dir), Feeds(spark, feed_dir))


# ---------------------------------------------------------------- classifications and lookups
def tax_family_of_debt_types(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.tax_family_of_debt_types(warehouse(spark, feed_dir))


def status_group_of_statuses(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.status_group_of_statuses(warehouse(spark, feed_dir))


def search_certificates(spark: SparkSession, feed_dir: str, **filters) -> DataFrame:
    """Certificate search; see ``reports.search_certificates`` for the filters."""
    reports.check_search_arguments(**filters)  # Before anything is looked up.
    return reports.search_certificates(warehouse(spark, feed_dir), **filters)


def debtor_details(spark: SparkSession, feed_dir: str, id_devedor: int | None = None) -> DataFrame:
    return reports.debtor_details(warehouse(spark, feed_dir), id_devedor)


def debtor_certificate_list(spark: SparkSession, feed_dir: str, id_devedor: int | None = None) -> DataFrame:
    """Certificates of one debtor; without an id, of the debtor with the largest linked balance."""
    wh = warehouse(spark, feed_dir)
    if id_devedor is None:
        with settings(spark, SMALL_TASKS):
            top = reports.top_debtors_by_balance(wh, k=1).first()
        id_devedor = top.id_devedor if top else None
    return reports.debtor_certificate_list(wh, id_devedor)


def certificate_detail(spark: SparkSession, feed_dir: str, num_cda: int | None = None) -> DataFrame:
    """One certificate; without a number, the certificate linked to the most debtors."""
    wh = warehouse(spark, feed_dir)
    if num_cda is None:
        with settings(spark, SMALL_TASKS):
            most = (wh.bridge_pairs.groupBy("fk_cda").agg(F.count(F.lit(1)).alias("n"))
                    .orderBy(F.col("n").desc(), F.col("fk_cda").asc()).first())
        num_cda = most.fk_cda if most else None
    return reports.certificate_detail(wh, num_cda)


def debt_type_name_search(spark: SparkSession, feed_dir: str, text: str = "taxa") -> DataFrame:
    return reports.debt_type_name_search(warehouse(spark, feed_dir), text)


# ---------------------------------------------------------------- summaries
def status_distribution(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.status_distribution(warehouse(spark, feed_dir))


def status_balance_distribution(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.status_balance_distribution(warehouse(spark, feed_dir))


def registrations_by_year(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.registrations_by_year(warehouse(spark, feed_dir))


def count_by_debt_type(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.count_by_debt_type(warehouse(spark, feed_dir))


def balance_by_debt_type(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.balance_by_debt_type(warehouse(spark, feed_dir))


def cumulative_balance_curve(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.cumulative_balance_curve(warehouse(spark, feed_dir))


def balance_percentile_buckets(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.balance_percentile_buckets(warehouse(spark, feed_dir))


def balance_by_year_and_debt_type(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.balance_by_year_and_debt_type(warehouse(spark, feed_dir))


def family_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.family_summary(warehouse(spark, feed_dir))


def debtor_exposure(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.debtor_exposure(warehouse(spark, feed_dir))


def top_debtors_by_balance(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.top_debtors_by_balance(warehouse(spark, feed_dir))


def debtor_kind_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.debtor_kind_summary(warehouse(spark, feed_dir))


def expected_recovery_by_debt_type(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.expected_recovery_by_debt_type(warehouse(spark, feed_dir))


def score_coverage_by_year(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.score_coverage_by_year(warehouse(spark, feed_dir))


def certificate_age_profile(spark: SparkSession, feed_dir: str, as_of_year: int | None = None) -> DataFrame:
    """Ages at ``as_of_year`` (the current calendar year when not given)."""
    year = as_of_year if as_of_year is not None else datetime.date.today().year
    return reports.certificate_age_profile(warehouse(spark, feed_dir), year)


def registrations_by_year_and_family(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.registrations_by_year_and_family(warehouse(spark, feed_dir))


def running_balance_by_year(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.running_balance_by_year(warehouse(spark, feed_dir))


def gini_by_family(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.gini_by_family(warehouse(spark, feed_dir))


def status_activity_by_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.status_activity_by_month(warehouse(spark, feed_dir))


def certificates_per_debtor_histogram(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.certificates_per_debtor_histogram(warehouse(spark, feed_dir))


def score_band_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.score_band_summary(warehouse(spark, feed_dir))


def multi_debtor_certificates(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.multi_debtor_certificates(warehouse(spark, feed_dir))


# ---------------------------------------------------------------- data quality and quarantine
def duplicate_key_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    return audit.duplicate_key_report(Feeds(spark, feed_dir))


def feed_null_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    return audit.feed_null_profile(Feeds(spark, feed_dir))


def orphan_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    return audit.orphan_report(from_feeds(spark, feed_dir))


def domain_violations(spark: SparkSession, feed_dir: str) -> DataFrame:
    return audit.domain_violations(from_feeds(spark, feed_dir))


def result_contract_check(spark: SparkSession, feed_dir: str) -> DataFrame:
    return audit.result_contract_check(warehouse(spark, feed_dir))


def certificate_rejects(spark: SparkSession, feed_dir: str, target: str | None = None) -> DataFrame:
    """Certificate lines that do not become facts, written beside the warehouse."""
    rejects = audit.certificate_rejects(Feeds(spark, feed_dir))
    return _persist(spark, rejects, feed_dir, "rejects", "certificate_rejects", target)


def link_rejects(spark: SparkSession, feed_dir: str, target: str | None = None) -> DataFrame:
    """Link pairs left out of the bridge, written beside the warehouse."""
    rejects = audit.link_rejects(from_feeds(spark, feed_dir))
    return _persist(spark, rejects, feed_dir, "rejects", "link_rejects", target)


def repeated_tax_ids(spark: SparkSession, feed_dir: str) -> DataFrame:
    return audit.repeated_tax_ids(Feeds(spark, feed_dir))


def debtor_id_clashes(spark: SparkSession, feed_dir: str) -> DataFrame:
    return audit.debtor_id_clashes(from_feeds(spark, feed_dir))


def date_cleaning_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    return audit.date_cleaning_report(Feeds(spark, feed_dir))


# ---------------------------------------------------------------- approximate summaries
def approx_distinct_debtors_by_type(spark: SparkSession, feed_dir: str) -> DataFrame:
    return approximate.approx_distinct_debtors_by_type(warehouse(spark, feed_dir))


def approx_balance_quantiles_by_family(spark: SparkSession, feed_dir: str) -> DataFrame:
    return approximate.approx_balance_quantiles_by_family(warehouse(spark, feed_dir))


def approx_cumulative_balance_curve(spark: SparkSession, feed_dir: str) -> DataFrame:
    return approximate.approx_cumulative_balance_curve(warehouse(spark, feed_dir))


# ---------------------------------------------------------------- analytics
def audit_sample_by_family(spark: SparkSession, feed_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return analytics.audit_sample_by_family(warehouse(spark, feed_dir), fraction, seed)


def codebtor_groups(spark: SparkSession, feed_dir: str) -> DataFrame:
    return analytics.codebtor_groups(warehouse(spark, feed_dir))


def debtor_entity_resolution(spark: SparkSession, feed_dir: str) -> DataFrame:
    return analytics.debtor_entity_resolution(Feeds(spark, feed_dir))


def payment_propensity_model(spark: SparkSession, feed_dir: str) -> DataFrame:
    return analytics.payment_propensity_model(warehouse(spark, feed_dir))


def recovery_score_imputation(spark: SparkSession, feed_dir: str) -> DataFrame:
    return analytics.recovery_score_imputation(warehouse(spark, feed_dir))


# ---------------------------------------------------------------- deliveries and copies
def _lasting(spark: SparkSession, job: str, feed_dir: str, target: str | None) -> LastingTables:
    """Lasting tables at ``target``, or new ones of this run below the shared folder."""
    return LastingTables(spark, target or f"{work_dir(spark, job, feed_dir)}/{load.new_load_id()}")


def merge_certificate_delivery(spark: SparkSession, feed_dir: str, cutoff: int | None = None,
                               target: str | None = None) -> DataFrame:
    """Merges a delivery of certificates and scores into the stored fact at ``target``; returns the merged fact.

    If nothing is stored there yet, the lines up to ``cutoff`` (default: the 80th percentile of line_no) are loaded
    first. The lines beyond it, or all lines if no cutoff is given for a stored fact, are the new delivery.
    """
    feeds, tables = Feeds(spark, feed_dir), _lasting(spark, "merge", feed_dir, target)
    certs, scores = feeds.certificates, feeds.scores
    crosswalk = from_feeds(spark, feed_dir).crosswalk
    if not tables.current().version:
        if cutoff is None:
            cutoff = int(certs.approxQuantile("line_no", [0.8], 0.001)[0])
        merge.merge_delivery(tables, certs.where(F.col("line_no") <= cutoff), scores.where(F.col("line_no") <= cutoff), crosswalk)
    later = F.lit(True) if cutoff is None else F.col("line_no") > cutoff
    return merge.read_fact(tables, merge.merge_delivery(tables, certs.where(later), scores.where(later), crosswalk))


def append_certificate_history(spark: SparkSession, feed_dir: str, target: str | None = None) -> DataFrame:
    """Appends both deliveries of certificates, one after the other, to the history at ``target``; returns the history.

    A delivery that is already stored there, or breaks a rule, fails and changes nothing.
    """
    tables = _lasting(spark, "history", feed_dir, target)
    for delivery, wh in enumerate((from_feeds(spark, feed_dir), later_delivery(spark, feed_dir)), 1):
        history.append_delivery(tables, delivery, wh.staged_certificates)
    return history.read_history(tables)


def refresh_warehouse(spark: SparkSession, feed_dir: str, target: str | None = None) -> DataFrame:
    """Replaces the loaded warehouse with that of the next delivery of certificates; rows of each table before and after.

    All tables change by one commit record, written after every check. Until then, and if a check fails, readers get the
    old tables. A target without a load gets that of the present delivery first.
    """
    root = target or f"{work_dir(spark, 'refresh', feed_dir)}/{load.new_load_id()}"
    before = load.resume_load(spark, Feeds(spark, feed_dir), root)
    after = load.run_load(spark, later_delivery(spark, feed_dir).feeds, root)
    return before.withColumnRenamed("row_count", "rows_before").join(after.withColumnRenamed("row_count", "rows_after"), "table_name")


def export_tables_to_database(spark: SparkSession, feed_dir: str, url: str | None = None) -> DataFrame:
    """Copies the five warehouse tables into a JDBC database and confirms them by reading back.

    Each table is appended in parallel (one connection per partition), then
    read back in key ranges, conformed to its declared types and compared with
    the source by an order-independent digest; a difference raises.  Without
    ``url`` the copy goes to a private in-memory embedded Derby database,
    which only this process can reach.
    """
    wh = warehouse(spark, feed_dir)
    url = url or f"jdbc:derby:memory:arrears_{load.new_load_id().replace('-', '_')};create=true"
    tables = {
        "dim_naturezas": wh.dim_debt_types, "dim_situacoes": wh.dim_statuses, "dim_devedores": wh.dim_debtors,
        "fatos_cdas": wh.fact, "jun_cdas_devedores": wh.bridge,
    }
    keys = {"dim_naturezas": "id_natureza", "dim_situacoes": "id_situacao", "dim_devedores": "id_devedor",
            "fatos_cdas": "num_cda", "jun_cdas_devedores": "id_juncao"}
    sources, copies = {}, {}
    for name in WAREHOUSE_ORDER:
        sources[name] = load.conform(tables[name], WAREHOUSE[name])
        delivery.write_jdbc(sources[name], url, name)
        copies[name] = load.conform(delivery.read_jdbc_ranges(spark, url, name, keys[name]), WAREHOUSE[name])
    digests = delivery.multiset_digest(sources, "source").unionByName(delivery.multiset_digest(copies, "copy"))
    found = {(r.side, r.feed): (r.rows, r.digest) for r in digests.collect()}
    changed = [n for n in WAREHOUSE_ORDER if found[("source", n)] != found[("copy", n)]]
    if changed:
        raise RuntimeError(f"database copies differ from the warehouse: {changed}")
    return spark.createDataFrame([(n, found[("copy", n)][0]) for n in WAREHOUSE_ORDER],
                                 "table_name string, row_count bigint")


def debtor_details_json(spark: SparkSession, feed_dir: str, target: str | None = None) -> DataFrame:
    """Debtor details as JSON records (keys name, tipo_pessoa, CPF/CNPJ), written as JSON lines."""
    records = delivery.json_records(
        reports.debtor_details(warehouse(spark, feed_dir)),
        {"name": "name", "tipo_pessoa": "tipo_pessoa", "CPF_CNPJ": "CPF/CNPJ"},
    )
    path = f"{target or default_target(spark, feed_dir)}/exports/debtor_details_json/{load.new_load_id()}"
    records.write.mode("errorifexists").text(path)
    return spark.read.text(path).select(F.col("value").alias("record"))


def csv_feed_roundtrip(spark: SparkSession, feed_dir: str, target: str | None = None) -> DataFrame:
    """Writes the seven feeds as header CSV, reads them back by header name, and
    checks each equals its table (empty text as NULL); returns the certificate feed."""
    feeds = Feeds(spark, feed_dir)
    root = f"{target or default_target(spark, feed_dir)}/csv/{load.new_load_id()}"
    load.run_parallel({name: (lambda n=name: delivery.write_csv_feed(feeds[n], f"{root}/{n}")) for name in FEEDS})
    back = {name: delivery.read_csv_feed(spark, f"{root}/{name}", schema) for name, schema in FEEDS.items()}
    originals = {
        name: feeds[name].select([
            F.when(F.col(f.name) != F.lit(""), F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "string"
            else F.col(f.name) for f in schema.fields
        ]) for name, schema in FEEDS.items()
    }
    checks = delivery.multiset_digest(originals, "original").unionByName(delivery.multiset_digest(back, "csv"))
    digests = {(r.side, r.feed): (r.rows, r.digest) for r in checks.collect()}
    changed = [name for name in FEEDS if digests[("original", name)] != digests[("csv", name)]]
    if changed:
        raise RuntimeError(f"CSV round trip changed rows of {changed}")
    return back["certificate_feed"]


# ---------------------------------------------------------------- streaming
def _stream_target(spark: SparkSession, job: str, feed_dir: str, target: str | None) -> str:
    return target or work_dir(spark, job, feed_dir)


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()


def stream_stage_certificates(spark: SparkSession, feed_dir: str, target: str | None = None,
                              source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stages certificates from the feed files read as a stream (resumes from its checkpoint).

    ``source`` is the landing folder holding ``certificate_feed*.parquet``;
    by default the feed folder itself.
    """
    root = _stream_target(spark, "stream_stage_certificates", feed_dir, target)
    crosswalk = from_feeds(spark, feed_dir).crosswalk
    _await([streaming_certificates.start_staging(spark, source or feed_dir, crosswalk, root, max_files_per_trigger)])
    return streaming_certificates.staged_certificates(spark, root)


def _streamed_aggregate(spark: SparkSession, feed_dir: str, target: str | None, source: str | None,
                        max_files_per_trigger: int | None, job: str) -> tuple[Warehouse, DataFrame]:
    root = _stream_target(spark, job, feed_dir, target)
    wh = from_feeds(spark, feed_dir)
    _await([streaming_deltas.start_aggregate(spark, source or feed_dir, wh.crosswalk, root, max_files_per_trigger)])
    return wh, streaming_deltas.aggregate_as_fact(streaming_deltas.current_aggregate(spark, f"{root}/aggregate"))


def stream_balance_by_debt_type(spark: SparkSession, feed_dir: str, target: str | None = None,
                                source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Balance by debt-type name, maintained incrementally (with retractions) as certificates stream in."""
    wh, cells = _streamed_aggregate(spark, feed_dir, target, source, max_files_per_trigger,
                                    "stream_balance_by_debt_type")
    types = wh.debt_types.select(F.col("id_natureza").alias("fk_natureza"), "name_key", "group_name")
    out = cells.join(types, "fk_natureza", "inner").groupBy("name_key", "group_name").agg(
        F.sum("valor_saldo").alias("saldo"))
    return out.select(F.col("group_name").alias("name"), F.col("saldo").cast("double").alias("Saldo"))


def stream_status_activity_by_month(spark: SparkSession, feed_dir: str, target: str | None = None,
                                    source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly status activity, maintained incrementally; late rows are never dropped."""
    wh, cells = _streamed_aggregate(spark, feed_dir, target, source, max_files_per_trigger,
                                    "stream_status_activity_by_month")
    statuses = wh.statuses.select(F.col("id_situacao").alias("fk_situacao"), "status_group")
    out = cells.join(statuses, "fk_situacao", "inner").groupBy(
        F.col("data_situacao").cast("date").alias("month"), "status_group"
    ).agg(F.sum("certificates").alias("certificates"), F.sum("valor_saldo").cast("decimal(25,2)").alias("saldo"))
    return out.select("month", "status_group", "certificates", "saldo")


def stream_debtor_bridge(spark: SparkSession, feed_dir: str, target: str | None = None,
                         source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The bridge pairs given everything streamed so far from links, certificates and debtors."""
    root = _stream_target(spark, "stream_debtor_bridge", feed_dir, target)
    crosswalk = from_feeds(spark, feed_dir).crosswalk
    _await(streaming_links.start_bridge_streams(spark, source or feed_dir, crosswalk, root, max_files_per_trigger))
    return streaming_links.current_bridge(spark, root)


def debtor_recovery_ranking(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The 100 debtors with the largest expected recovery (balance times score)."""
    return reports.debtor_recovery_ranking(warehouse(spark, feed_dir))


# ---------------------------------------------------------------- portfolio studies
def later_delivery(spark: SparkSession, feed_dir: str) -> Warehouse:
    """The tables that the next delivery of certificates gives with the other feeds as they are."""
    feeds = Feeds(spark, feed_dir)
    later = spark.read.parquet(f"{feed_dir.rstrip('/')}/later_certificate_feed.parquet")
    return Warehouse.from_feeds(Feeds.from_frames(spark, {**{name: feeds[name] for name in FEEDS}, "certificate_feed": later}))


def status_transition_matrix(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Certificates moving between status groups from one delivery to the next."""
    return portfolio.status_transition_matrix(from_feeds(spark, feed_dir), later_delivery(spark, feed_dir))


def balance_rollforward(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Opening to closing balance per debt type between two deliveries."""
    return portfolio.balance_rollforward(from_feeds(spark, feed_dir), later_delivery(spark, feed_dir))


def debtor_statements(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Statement of account of every debtor."""
    return portfolio.debtor_statements(warehouse(spark, feed_dir))


def debtor_status_positions(spark: SparkSession, feed_dir: str, target: str | None = None, **filters) -> DataFrame:
    """Certificates and balance per debtor and status; see ``portfolio.debtor_status_positions`` for the filters.

    The query reads the tables ``warehouse.*``, which are pointed to the load of these feeds at ``target`` first. Feeds
    that aren't loaded there yet are loaded.
    """
    portfolio.check_search_arguments(*(filters.get(name) for name in ("minSaldo", "maxSaldo", "minAno", "maxAno")))
    root, feeds = target or default_target(spark, feed_dir), Feeds(spark, feed_dir)
    if load.committed_warehouse(spark, root, feeds) is None:
        load.run_load(spark, feeds, root)
    load.publish_by_name(spark, root, feeds.fingerprint())
    return portfolio.debtor_status_positions(spark, **filters)


def time_to_payment_curve(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Share of debts still unpaid by months since registration."""
    return portfolio.time_to_payment_curve(warehouse(spark, feed_dir))


def score_model_comparison(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How well each scoring model tells paid certificates from unpaid ones."""
    return portfolio.score_model_comparison(warehouse(spark, feed_dir), Feeds(spark, feed_dir).scores)


def delivery_change_log(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every value of a certificate that changed from one delivery to the next."""
    return portfolio.delivery_change_log(from_feeds(spark, feed_dir), later_delivery(spark, feed_dir))


def debtor_payment_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Paid certificates and their balance per debtor and year of payment."""
    return portfolio.debtor_payment_history(from_feeds(spark, feed_dir), later_delivery(spark, feed_dir))


# ---------------------------------------------------------------- taxpayers
def tax_clearance_register(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Whether a clearance certificate can be issued to each taxpayer, and what is open if not."""
    return taxpayers.tax_clearance_register(warehouse(spark, feed_dir), Feeds(spark, feed_dir))


def masked_warehouse_copy(spark: SparkSession, feed_dir: str, secret: str = "trial run", target: str | None = None) -> DataFrame:
    """Copies the warehouse without personal data to ``target``; returns certificates and balance per pseudonym, from the copy."""
    tables = _lasting(spark, "masked", feed_dir, target)
    copied = taxpayers.write_masked_copy(tables, warehouse(spark, feed_dir), secret)
    return reports.debtor_exposure(taxpayers.read_masked_copy(tables, copied))
