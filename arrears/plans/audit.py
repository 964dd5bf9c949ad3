"""Data-quality and quarantine reports over the raw feeds and the built tables.

All of them are aggregations or anti-joins planned by Catalyst; only their
(small) results are ever brought back, never the rows they examine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrears.functions.parsing import (
    floor_timestamp, is_decimal_numeral, is_registration_date_text, parse_registration_date, round_balance,
)
from arrears.functions.text import strip_leading_zeros
from arrears.operators.dedup import keep_first
from arrears.operators.quality import check_result_contract
from arrears.plans import reports
from arrears.plans.staging import chosen_certificate_rows
from arrears.plans.warehouse import Warehouse
from arrears.session import SMALL_TASKS, settings, stored
from arrears.sources.feeds import Feeds

# Natural key of every raw feed.
NATURAL_KEYS = {
    "certificate_feed": ["numCDA"],
    "score_feed": ["numCDA"],
    "debtor_link_feed": ["numCDA", "idPessoa"],
    "individual_feed": ["idpessoa"],
    "company_feed": ["idpessoa"],
    "debt_type_feed": ["idNaturezadivida"],
    "status_feed": ["codSituacaoCDA"],
}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _once_per_line(df: DataFrame) -> DataFrame:
    """Rows that share a line_no are copies of one delivered line: keep one."""
    return df.dropDuplicates(["line_no"]) if "line_no" in df.columns else df


def duplicate_key_report(feeds: Feeds) -> DataFrame:
    """Natural-key values held by two or more rows of a feed, with their distinct variants."""
    parts = []
    for feed, keys in NATURAL_KEYS.items():
        df = _once_per_line(feeds[feed])
        for k in keys:
            df = df.where(F.col(k).isNotNull())
        payload = F.struct(*[F.col(c) for c in df.columns if c != "line_no"])
        key_text = F.concat_ws(":", *[F.col(k).cast("string") for k in keys])
        grouped = df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct(payload).alias("distinct_rows")
        ).where(F.col("rows") > 1)
        parts.append(grouped.select(
            F.lit(feed).alias("feed"), key_text.alias("key_value"), "rows", "distinct_rows"
        ))
    return _union(parts)


def feed_null_profile(feeds: Feeds) -> DataFrame:
    """Rows, NULLs, blank texts and distinct values of every column of every feed.

    Rows are turned into (column, value) pairs, which tasks count before they
    are shuffled. So one aggregate serves all columns, and a value that most
    rows share reaches the shuffle once per task.
    """
    pairs, columns = [], []
    for feed in NATURAL_KEYS:
        fields = feeds[feed].schema.fields
        columns += [(feed, f.name) for f in fields]
        # Adding zero makes the two zeros of floating-point numbers one value.
        texts = [(F.col(f.name) + F.lit(0.0) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)).cast("string") for f in fields]
        values = F.array(*[F.struct(F.lit(f.name).alias("column_name"), text.alias("value")) for f, text in zip(fields, texts)])
        pairs.append(feeds[feed].select(F.lit(feed).alias("feed"), F.inline(values)))
    counts = _union(pairs).groupBy("feed", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    value = F.col("value")
    profile = counts.groupBy("feed", "column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(value.isNull(), F.col("n"))).alias("nulls"),
        F.sum(F.when(value.rlike(r"^\s*$"), F.col("n"))).alias("empty"), F.count("value").alias("distinct_values"),
    )
    # Columns of empty feeds have no values, but a row of the profile.
    every = feeds.spark.createDataFrame(columns, "feed string, column_name string")
    numbers = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("rows", "nulls", "empty", "distinct_values")]
    return every.join(profile, ["feed", "column_name"], "left").select("feed", "column_name", *numbers)


def _orphans(relation: str, rows: DataFrame, key: str) -> DataFrame:
    return rows.agg(
        F.count(F.lit(1)).alias("orphan_rows"), F.count_distinct(F.col(key)).alias("orphan_keys")
    ).select(F.lit(relation).alias("relation"), "orphan_rows", "orphan_keys")


def orphan_report(wh: Warehouse) -> DataFrame:
    """References that point to nothing, per relation the warehouse relies on.

    What all relations need of the certificates is stored first, so their feed is read once.
    """
    certs = stored(chosen_certificate_rows(wh.feeds.certificates).select(
        "numCDA", "idNaturezaDivida", "codSituacaoCDA", round_balance("ValSaldo").alias("balance")
    ), "certificate-references")
    unmapped = certs.join(wh.crosswalk.select(F.col("old_id").alias("idNaturezaDivida")), "idNaturezaDivida", "left_anti")
    bad_status = certs.join(wh.staged_statuses.select("codSituacaoCDA"), "codSituacaoCDA", "left_anti")
    lonely_scores = wh.staged_scores.join(certs.select("numCDA"), "numCDA", "left_anti")
    pairs = wh.staged_links.select("numCDA", "idPessoa").distinct()
    fact_ids = certs.where("balance >= 0").select("numCDA")
    no_cert = pairs.join(fact_ids, "numCDA", "left_anti")
    no_debtor = pairs.join(fact_ids, "numCDA", "left_semi").join(
        wh.dim_debtors.select(F.col("id_devedor").alias("idPessoa")), "idPessoa", "left_anti"
    )
    return _union([
        _orphans("certificate_debt_type", unmapped, "idNaturezaDivida"),
        _orphans("certificate_status", bad_status, "codSituacaoCDA"),
        _orphans("score_certificate", lonely_scores, "numCDA"),
        _orphans("link_certificate", no_cert, "numCDA"),
        _orphans("link_debtor", no_debtor, "idPessoa"),
    ])


def _rule(name: str, df: DataFrame, value: Column, broken: Column) -> DataFrame:
    return df.where(value.isNotNull() & broken).agg(
        F.count(F.lit(1)).alias("violations"), F.min(value.cast("string")).alias("example")
    ).select(F.lit(name).alias("rule"), "violations", "example")


def domain_violations(wh: Warehouse) -> DataFrame:
    """Staged values breaking their declared width, precision or allowed values (one row per rule)."""
    pf, pj = wh.staged_individuals, wh.staged_companies
    lines = _once_per_line(wh.feeds.certificates)
    saldo = F.col("ValSaldo")
    bad_balance = ~is_decimal_numeral(saldo) | round_balance(saldo).isNull()
    return _union([
        _rule("pf_name", pf, F.col("descNome"), F.char_length("descNome") > 255),
        _rule("pj_name", pj, F.col("descNome"), F.char_length("descNome") > 255),
        _rule("pf_tax_id", pf, F.col("numCPF"), F.char_length("numCPF") > 14),
        _rule("pj_tax_id", pj, F.col("numCNPJ"), F.char_length("numCNPJ") > 18),
        _rule("debt_type_name", wh.staged_debt_types, F.col("nomNaturezaDivida"),
              F.char_length("nomNaturezaDivida") > 255),
        _rule("status_kind", wh.staged_statuses, F.col("tipoSituacao"), F.char_length("tipoSituacao") != 1),
        _rule("balance", lines, saldo, bad_balance),
    ])


def result_contract_check(wh: Warehouse) -> DataFrame:
    """NULL counts per output column of the public queries, flagged when the column is required."""
    wh = wh.with_stored_fact()
    checks = [
        ("search_certificates", reports.search_rows(wh), ["numCDA", "valor_saldo_atualizado",
                                                          "qtde_anos_idade_cda", "agrupamento_situacao",
                                                          "natureza"]),
        ("debtor_details", reports.debtor_details(wh), ["name", "tipo_pessoa"]),
        ("status_distribution", reports.status_distribution(wh), None),
        ("registrations_by_year", reports.registrations_by_year(wh), None),
        ("cumulative_balance_curve", reports.cumulative_balance_curve(wh), None),
        ("count_by_debt_type", reports.count_by_debt_type(wh), None),
        ("balance_by_debt_type", reports.balance_by_debt_type(wh), None),
    ]
    found = _union([check_result_contract(df, req if req is not None else df.columns, name)
                    for name, df, req in checks])
    with settings(found.sparkSession, SMALL_TASKS):
        return stored(found, "result-contracts")


def certificate_rejects(feeds: Feeds) -> DataFrame:
    """Every delivered certificate line that does not become a fact row, with the reason.

    A chosen line whose balance text is not a decimal numeral has no balance at
    all; it is reported as ``invalid_balance``.
    """
    lines = _once_per_line(feeds.certificates)
    # The chosen lines are joined on the line, not on the number, which may repeat without bound.
    chosen = lines.groupBy("numCDA").agg(F.min("line_no").alias("_chosen")).select("_chosen")
    ranked = lines.join(chosen, F.col("line_no") == F.col("_chosen"), "left").withColumn("_bal", round_balance("ValSaldo"))
    reason = (F.when(F.col("_chosen").isNull(), F.lit("duplicate"))
              .when(F.col("_bal").isNull(), F.lit("invalid_balance"))
              .when(F.col("_bal") < F.lit(0), F.lit("negative_balance")))
    return ranked.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "line_no", "numCDA", "ValSaldo", "reason"
    )


def link_rejects(wh: Warehouse) -> DataFrame:
    """Every distinct link pair left out of the bridge, with the reason and its repeat count."""
    pairs = wh.staged_links.groupBy("numCDA", "idPessoa").agg(F.count(F.lit(1)).alias("repeats"))
    fact_ids = wh.fact.select(F.col("num_cda").alias("numCDA"), F.lit(True).alias("_in_fact"))
    debtor_ids = wh.dim_debtors.select(F.col("id_devedor").alias("idPessoa"), F.lit(True).alias("_known"))
    joined = pairs.join(fact_ids, "numCDA", "left").join(debtor_ids, "idPessoa", "left")
    reason = (F.when(F.col("_in_fact").isNull(), F.lit("unknown_certificate"))
              .when(F.col("_known").isNull(), F.lit("unknown_debtor")))
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "numCDA", "idPessoa", "reason", "repeats"
    )


def _repeated(feed: DataFrame, tax: str, kind: str) -> DataFrame:
    kept = keep_first(feed, ["idpessoa"], ["line_no"]).withColumn("_k", strip_leading_zeros(tax))
    present = kept.where(F.col("_k").isNotNull())
    holders = present.groupBy("_k").agg(
        F.min("line_no").alias("_holder_line"), F.min_by("idpessoa", "line_no").alias("holder_id")
    )
    # Stored, so that the join shuffles both sides and can split the rows of a tax id held by very many.
    lost = present.join(stored(holders, "tax-id-holders"), "_k", "inner").where(F.col("line_no") != F.col("_holder_line"))
    return lost.select(
        F.lit(kind).alias("kind"), F.col("idpessoa").alias("idPessoa"), F.col(tax).alias("tax_id"), "holder_id"
    )


def repeated_tax_ids(feeds: Feeds) -> DataFrame:
    """Staged debtors whose tax id was blanked, with the id of the earlier holder."""
    return _repeated(feeds.individuals, "numcpf", "PF").unionByName(
        _repeated(feeds.companies, "numCNPJ", "PJ")
    )


def debtor_id_clashes(wh: Warehouse) -> DataFrame:
    """Companies shadowed by an individual with the same id, with the certificates they lose."""
    both = wh.staged_individuals.select(
        F.col("idPessoa").alias("id_devedor"), F.col("descNome").alias("individual_name")
    ).join(
        wh.staged_companies.select(F.col("idPessoa").alias("id_devedor"), F.col("descNome").alias("company_name")),
        "id_devedor", "inner",
    )
    links = wh.staged_links.select(F.col("idPessoa").alias("id_devedor"), F.col("numCDA").alias("num_cda"))
    linked = links.join(both.select("id_devedor"), "id_devedor", "left_semi").join(
        wh.fact.select("num_cda"), "num_cda", "left_semi"
    ).groupBy("id_devedor").agg(F.count_distinct("num_cda").alias("linked_certificates"))
    return both.join(linked, "id_devedor", "left").select(
        "id_devedor", "individual_name", "company_name",
        F.coalesce("linked_certificates", F.lit(0)).cast("long").alias("linked_certificates"),
    )


DATE_OUTCOMES = ["kept", "floored", "invalid", "missing"]


def date_cleaning_report(feeds: Feeds) -> DataFrame:
    """How the registration date of each chosen certificate row was cleaned."""
    chosen = chosen_certificate_rows(feeds.certificates)
    raw = F.col("datCadastramento")
    parsed = parse_registration_date(raw)
    outcome = (F.when(raw.isNull() | raw.rlike(r"^\s*$"), F.lit("missing"))
               .when(~is_registration_date_text(raw) | parsed.isNull(), F.lit("invalid"))
               .when(floor_timestamp(parsed) != parsed, F.lit("floored"))
               .otherwise(F.lit("kept")))
    counts = chosen.agg(*[F.count_if(outcome == F.lit(o)).alias(o) for o in DATE_OUTCOMES])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(o).alias("outcome"), F.col(o).cast("long").alias("certificates")) for o in DATE_OUTCOMES
    ])).alias("s")).select("s.*")
