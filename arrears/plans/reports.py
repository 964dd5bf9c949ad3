"""Lookups and portfolio summaries over the star schema.

Each report takes a ``Warehouse`` (built from feeds or wrapping stored tables)
and returns a DataFrame with a fixed schema.  Aggregations run as partial
(map-side) plus final hash aggregates; small dimensions join by broadcast after
a row-count check; ranking of large groups uses the range-partitioned rank of
``arrears.operators.ranking`` instead of a single-task window.
"""

from __future__ import annotations

import datetime
import re
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions import predicates as P
from arrears.operators.ordering import by_label, paginate, sorted_small
from arrears.operators.ranking import equal_count_bucket, rank_within_groups, running_within_groups
from arrears.operators.shaping import conditional_share, fill_missing, percent, pivot_wide, running_sum
from arrears.plans.warehouse import Warehouse
from arrears.schemas import MONEY_SUM, TAX_FAMILIES
from arrears.session import broadcast_if_small

# Points of the cumulative balance curve: 1, 5, 10, ..., 100.
CURVE_POINTS = [1] + list(range(5, 101, 5))
# Quantiles reported by the approximate quantile summary.
GROUP_COLUMNS = {"Em cobranca": "Em_cobranca", "Cancelada": "Cancelada", "Quitada": "Quitada"}


def _money_sum(c: str = "valor_saldo") -> Column:
    return F.sum(F.col(c)).cast(MONEY_SUM)


# ---------------------------------------------------------------- classifications
def tax_family_of_debt_types(wh: Warehouse) -> DataFrame:
    return wh.debt_types.select("id_natureza", "descricao_natureza", "family")


def status_group_of_statuses(wh: Warehouse) -> DataFrame:
    return wh.statuses.select("id_situacao", "descricao_situacao", "status_group")


# ---------------------------------------------------------------- certificate search
class SearchArgumentError(ValueError):
    """An invalid search argument, rejected before any data is read."""


def check_search_arguments(
    minSaldo: float | None = None,
    maxSaldo: float | None = None,
    minAno: int | None = None,
    maxAno: int | None = None,
    sort_by: str = "ano",
    sort_order: str = "asc",
    skip: int = 0,
    limit: int = 100,
    **others,
) -> None:
    """Raises ``SearchArgumentError`` for arguments that ``search_certificates`` refuses."""
    if minSaldo is not None and maxSaldo is not None and minSaldo > maxSaldo:
        raise SearchArgumentError("minSaldo must not exceed maxSaldo")
    if minAno is not None and maxAno is not None and minAno > maxAno:
        raise SearchArgumentError("minAno must not exceed maxAno")
    if sort_by not in ("ano", "valor"):
        raise SearchArgumentError("sort_by must be 'ano' or 'valor'")
    if sort_order not in ("asc", "desc"):
        raise SearchArgumentError("sort_order must be 'asc' or 'desc'")
    if skip < 0:
        raise SearchArgumentError("skip must be >= 0")
    if limit <= 0:
        raise SearchArgumentError("limit must be > 0")


def search_certificates(
    wh: Warehouse,
    numCDA: str = "",
    minSaldo: float | None = None,
    maxSaldo: float | None = None,
    minAno: int | None = None,
    maxAno: int | None = None,
    natureza: str = "",
    agrupamento_situacao: int | None = None,
    sort_by: str = "ano",
    sort_order: str = "asc",
    skip: int = 0,
    limit: int = 100,
    as_of_year: int | None = None,
) -> DataFrame:
    """Optional filters over the fact and its debt type, sorted, one page.

    Filters become Column predicates on the fact scan (pushed into Parquet when
    the fact is stored); the sort plus offset and limit plan as a top-k, so the
    fact is never globally sorted.
    """
    check_search_arguments(minSaldo, maxSaldo, minAno, maxAno, sort_by, sort_order, skip, limit)
    year = as_of_year if as_of_year is not None else datetime.date.today().year

    if numCDA and not (re.fullmatch(r"-?(0|[1-9][0-9]*)", numCDA) and -(2**63) <= int(numCDA) < 2**63):
        number_filter = F.lit(False)  # text that is no certificate number matches nothing
    else:
        number_filter = P.equals("num_cda", int(numCDA) if numCDA else None)
    fact = wh.fact.where(P.all_of([
        number_filter,
        P.in_range("valor_saldo", money_bound(minSaldo), money_bound(maxSaldo), "balance"),
        P.in_range("ano_inscricao", minAno, maxAno, "year"),
        P.equals("fk_situacao", agrupamento_situacao),
    ]))
    types = wh.debt_types
    if natureza:
        types = types.where(P.contains_folded("descricao_natureza", natureza))
    types = types.select(F.col("id_natureza").alias("fk_natureza"), "descricao_natureza")
    rows = fact.join(types, "fk_natureza", "inner")

    key = F.col("ano_inscricao") if sort_by == "ano" else F.col("valor_saldo")
    key = key.asc() if sort_order == "asc" else key.desc()
    page = paginate(rows, [key, F.col("num_cda").asc()], skip, limit)
    return _search_output(page, year)


def money_bound(value):
    """A numeric bound as an exact decimal literal (0 is a real bound)."""
    return None if value is None else Decimal(str(value))


def search_rows(wh: Warehouse, as_of_year: int | None = None) -> DataFrame:
    """Every fact row in the search's output shape, unsorted and unpaged."""
    year = as_of_year if as_of_year is not None else datetime.date.today().year
    types = wh.debt_types.select(F.col("id_natureza").alias("fk_natureza"), "descricao_natureza")
    return _search_output(wh.fact.join(types, "fk_natureza", "inner"), year)


def _search_output(rows: DataFrame, year: int) -> DataFrame:
    return rows.select(
        F.col("num_cda").cast("string").alias("numCDA"),
        F.col("valor_saldo").cast("double").alias("valor_saldo_atualizado"),
        (F.lit(year) - F.col("ano_inscricao")).cast("int").alias("qtde_anos_idade_cda"),
        F.col("fk_situacao").alias("agrupamento_situacao"),
        F.col("descricao_natureza").alias("natureza"),
        F.col("prob_recuperacao").alias("score"),
    )


# ---------------------------------------------------------------- debtor lookups
def debtor_details(wh: Warehouse, id_devedor: int | None = None) -> DataFrame:
    """Distinct (name, kind, tax id) of debtors holding at least one fact certificate."""
    debtors = wh.dim_debtors
    linked = wh.bridge_pairs.select(F.col("fk_devedor").alias("id_devedor"))
    if id_devedor is not None:
        debtors = debtors.where(F.col("id_devedor") == F.lit(id_devedor))
        linked = linked.where(F.col("id_devedor") == F.lit(id_devedor))
    held = debtors.join(linked, "id_devedor", "left_semi")
    return held.select(
        F.col("nome").alias("name"), "tipo_pessoa", F.col("cpf_cnpj").alias("CPF_CNPJ")
    ).distinct()


def debtor_certificate_list(wh: Warehouse, id_devedor: int | None) -> DataFrame:
    """Every fact certificate linked to one debtor, with names, status group and score."""
    pairs = wh.bridge_pairs.where(F.col("fk_devedor") == F.lit(id_devedor))
    # A large debtor can hold many certificates: broadcast only after a count.
    certs = broadcast_if_small(pairs.select(F.col("fk_cda").alias("num_cda")))
    rows = wh.fact_with_types_and_statuses().join(certs, "num_cda", "inner")
    return rows.select(
        "num_cda", "ano_inscricao", "valor_saldo", "prob_recuperacao",
        F.col("descricao_natureza").alias("natureza"), F.col("descricao_situacao").alias("situacao"),
        "status_group",
    )


def certificate_detail(wh: Warehouse, num_cda: int | None) -> DataFrame:
    """One certificate with debt type, status, score and each of its debtors (or one NULL row).

    The number filters the feeds or stored tables themselves, before anything is shuffled.
    """
    fact = wh.fact_with_types_and_statuses().where(F.col("num_cda") == F.lit(num_cda))
    pairs = wh.bridge_pairs.where(F.col("fk_cda") == F.lit(num_cda))
    # The links of one certificate are few; the count check guards the broadcast.
    debtors = wh.dim_debtors.withColumnRenamed("id_devedor", "fk_devedor").join(
        broadcast_if_small(pairs), "fk_devedor", "inner"
    ).select(F.col("fk_cda").alias("num_cda"), F.col("fk_devedor").alias("id_devedor"), "nome",
             "tipo_pessoa", "cpf_cnpj")
    rows = fact.join(debtors, "num_cda", "left")
    return rows.select(
        "num_cda", "valor_saldo", "prob_recuperacao",
        F.col("descricao_natureza").alias("natureza"), F.col("descricao_situacao").alias("situacao"),
        "id_devedor", "nome", "tipo_pessoa", "cpf_cnpj",
    )


def debt_type_name_search(wh: Warehouse, text: str) -> DataFrame:
    """Debt types whose folded name contains the folded text, with their fact counts."""
    if not text:
        raise ValueError("text must not be empty")
    counts = wh.fact.groupBy(F.col("fk_natureza").alias("id_natureza")).agg(
        F.count(F.lit(1)).alias("certificates")
    )
    types = wh.debt_types.where(P.contains_folded("descricao_natureza", text))
    out = types.join(counts, "id_natureza", "left")
    return out.select(
        "id_natureza", "descricao_natureza", F.coalesce("certificates", F.lit(0)).cast("long").alias("certificates")
    )


# ---------------------------------------------------------------- summaries by debt type
def _by_name(wh: Warehouse, *aggs: Column) -> DataFrame:
    return wh.fact_with_types().groupBy("name_key", "group_name").agg(*aggs)


def count_by_debt_type(wh: Warehouse) -> DataFrame:
    out = _by_name(wh, F.count(F.lit(1)).alias("Quantidade"))
    return sorted_small(out.select(F.col("group_name").alias("name"), "Quantidade"), by_label("name"))


def balance_by_debt_type(wh: Warehouse) -> DataFrame:
    out = _by_name(wh, _money_sum().alias("saldo"))
    return sorted_small(out.select(
        F.col("group_name").alias("name"), F.col("saldo").cast("double").alias("Saldo")
    ), by_label("name"))


def status_distribution(wh: Warehouse) -> DataFrame:
    """Share of each debt-type name's certificates in each status group, ordered by name."""
    rows = wh.fact_with_types_and_statuses()
    shares = conditional_share(
        rows, ["name_key", "group_name"],
        {col: F.col("status_group") == F.lit(group) for group, col in GROUP_COLUMNS.items()},
    )
    return sorted_small(shares.select(F.col("group_name").alias("name"), *GROUP_COLUMNS.values()), by_label("name"))


def status_balance_distribution(wh: Warehouse) -> DataFrame:
    """Share of each debt-type name's balance in each status group (NULL when the total is 0)."""
    rows = wh.fact_with_types_and_statuses()
    aggs = [_money_sum().alias("_s")] + [
        F.sum(F.when(F.col("status_group") == F.lit(group), F.col("valor_saldo")).otherwise(F.lit(0)))
        .cast(MONEY_SUM).alias(col)
        for group, col in GROUP_COLUMNS.items()
    ]
    out = rows.groupBy("name_key", "group_name").agg(*aggs)
    return out.select(
        F.col("group_name").alias("name"),
        *[
            F.when(F.col("_s") != F.lit(0), percent(F.col(col), F.col("_s"))).alias(col)
            for col in GROUP_COLUMNS.values()
        ],
    )


def balance_by_year_and_debt_type(wh: Warehouse) -> DataFrame:
    out = wh.fact.groupBy("ano_inscricao", "fk_natureza").agg(
        F.count(F.lit(1)).alias("certificates"), _money_sum().alias("saldo")
    )
    return out.select(
        F.col("ano_inscricao").alias("ano"), F.col("fk_natureza").alias("id_natureza"), "certificates", "saldo"
    )


def expected_recovery_by_debt_type(wh: Warehouse) -> DataFrame:
    scored = F.col("prob_recuperacao").isNotNull()
    per_type = wh.fact.groupBy(F.col("fk_natureza").alias("id_natureza")).agg(
        F.count(F.lit(1)).alias("certificates"),
        _money_sum().alias("saldo"),
        F.coalesce(F.sum(F.when(scored, F.col("valor_saldo"))), F.lit(0)).cast(MONEY_SUM).alias("scored_saldo"),
        F.coalesce(
            F.sum(F.when(scored, F.col("valor_saldo").cast("double") * F.col("prob_recuperacao"))), F.lit(0.0)
        ).alias("expected"),
    )
    names = wh.debt_types.select("id_natureza", "descricao_natureza")
    return per_type.join(names, "id_natureza", "inner").select(
        "id_natureza", "descricao_natureza", "certificates", "saldo", "scored_saldo", "expected"
    )


# ---------------------------------------------------------------- summaries by year / family
def registrations_by_year(wh: Warehouse) -> DataFrame:
    out = wh.fact.groupBy("ano_inscricao").agg(F.count(F.lit(1)).alias("Quantidade"))
    return sorted_small(out.select(F.col("ano_inscricao").alias("ano"), "Quantidade"), "ano")


def score_coverage_by_year(wh: Warehouse) -> DataFrame:
    out = wh.fact.groupBy("ano_inscricao").agg(
        F.count(F.lit(1)).alias("certificates"), F.count("prob_recuperacao").alias("scored")
    )
    return out.select(
        F.col("ano_inscricao").alias("ano"), "certificates", "scored",
        (F.lit(100.0) * F.col("scored") / F.col("certificates")).alias("coverage"),
    )


def running_balance_by_year(wh: Warehouse) -> DataFrame:
    """Balance per year and its running total (the window runs over one row per year)."""
    per_year = wh.fact.groupBy(F.col("ano_inscricao").alias("ano")).agg(_money_sum().alias("saldo"))
    return per_year.select("ano", "saldo", running_sum("saldo", [], ["ano"]).cast(MONEY_SUM).alias("running_saldo"))


def family_summary(wh: Warehouse) -> DataFrame:
    out = wh.fact_with_types().groupBy("family").agg(
        F.count(F.lit(1)).alias("certificates"),
        _money_sum().alias("saldo"),
        F.count("prob_recuperacao").alias("scored"),
        F.avg("prob_recuperacao").alias("mean_score"),
    )
    return out.select("family", "certificates", "saldo", "scored", "mean_score")


def registrations_by_year_and_family(wh: Warehouse) -> DataFrame:
    rows = wh.fact_with_types()
    aggs = [F.count_if(F.col("family") == F.lit(f)).alias(f) for f in TAX_FAMILIES]
    aggs.append(F.count_if(F.col("family").isNull()).alias("other"))
    out = rows.groupBy(F.col("ano_inscricao").alias("ano")).agg(*aggs)
    return out.select("ano", *TAX_FAMILIES, "other")


def certificate_age_profile(wh: Warehouse, as_of_year: int) -> DataFrame:
    rows = wh.fact_with_types().withColumn("age", (F.lit(as_of_year) - F.col("ano_inscricao")).cast("int"))
    out = rows.groupBy("family", "age").agg(F.count(F.lit(1)).alias("certificates"), _money_sum().alias("saldo"))
    return out.select("family", "age", "certificates", "saldo")


def status_activity_by_month(wh: Warehouse) -> DataFrame:
    rows = wh.fact.join(
        wh.statuses.select(F.col("id_situacao").alias("fk_situacao"), "status_group"), "fk_situacao", "inner"
    )
    return aggregate_status_activity(rows)


def aggregate_status_activity(rows: DataFrame) -> DataFrame:
    """Monthly counts and balances by status group of fact-shaped rows."""
    month = F.trunc(F.col("data_situacao").cast("date"), "month").alias("month")
    out = rows.groupBy(month, "status_group").agg(F.count(F.lit(1)).alias("certificates"), _money_sum().alias("saldo"))
    return out.select("month", "status_group", "certificates", "saldo")


def score_band_summary(wh: Warehouse) -> DataFrame:
    rows = wh.fact.join(
        wh.statuses.select(F.col("id_situacao").alias("fk_situacao"), "status_group"), "fk_situacao", "inner"
    )
    raw_band = F.floor(F.col("prob_recuperacao") * F.lit(10))
    band = F.when(F.col("prob_recuperacao").isNull(), F.lit(None)).otherwise(
        F.least(F.greatest(raw_band, F.lit(0)), F.lit(9))
    ).cast("int")
    out = rows.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("certificates"),
        _money_sum().alias("saldo"),
        F.count_if(F.col("status_group") == F.lit("Quitada")).alias("paid"),
    )
    return out.select("band", "certificates", "saldo", "paid")


# ---------------------------------------------------------------- debtor summaries
def debtor_exposure(wh: Warehouse) -> DataFrame:
    """Certificates and balance per linked debtor; the aggregate combines map-side,
    so a debtor linked to a large share of certificates is summed in parallel."""
    linked = wh.bridge_pairs.join(wh.balances.withColumnRenamed("num_cda", "fk_cda"), "fk_cda", "inner")
    per_debtor = linked.groupBy(F.col("fk_devedor").alias("id_devedor")).agg(
        F.count(F.lit(1)).alias("certificates"), _money_sum().alias("saldo")
    )
    kinds = wh.dim_debtors.select("id_devedor", "tipo_pessoa")
    return per_debtor.join(kinds, "id_devedor", "inner").select(
        "id_devedor", "tipo_pessoa", "certificates", "saldo"
    )


def top_debtors_by_balance(wh: Warehouse, k: int = 100) -> DataFrame:
    """The k debtors with the largest linked balance (a top-k, never a global sort)."""
    top = debtor_exposure(wh).orderBy(F.col("saldo").desc(), F.col("id_devedor").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("saldo").desc(), F.col("id_devedor").asc())).cast("int")
    )
    names = wh.dim_debtors.select("id_devedor", "nome")
    # The ranked side holds at most k rows.
    return names.join(F.broadcast(ranked), "id_devedor", "inner").select(
        "rank", "id_devedor", "nome", "tipo_pessoa", "certificates", "saldo"
    )


def debtor_kind_summary(wh: Warehouse) -> DataFrame:
    dims = wh.dim_debtors.select("id_devedor", "tipo_pessoa")
    pairs = wh.bridge_pairs
    debtors = dims.groupBy("tipo_pessoa").agg(F.count(F.lit(1)).alias("debtors"))
    linked_ids = dims.join(pairs.select(F.col("fk_devedor").alias("id_devedor")), "id_devedor", "left_semi")
    linked = linked_ids.groupBy("tipo_pessoa").agg(F.count(F.lit(1)).alias("linked_debtors"))
    kind_certs = (
        pairs.join(dims.withColumnRenamed("id_devedor", "fk_devedor"), "fk_devedor", "inner")
        .select("fk_cda", "tipo_pessoa").distinct()
        .join(wh.fact.select(F.col("num_cda").alias("fk_cda"), "valor_saldo"), "fk_cda", "inner")
    )
    certs = kind_certs.groupBy("tipo_pessoa").agg(
        F.count(F.lit(1)).alias("certificates"), _money_sum().alias("saldo")
    )
    out = debtors.join(linked, "tipo_pessoa", "left").join(certs, "tipo_pessoa", "left")
    return out.select(
        "tipo_pessoa", "debtors",
        F.coalesce("linked_debtors", F.lit(0)).cast("long").alias("linked_debtors"),
        F.coalesce("certificates", F.lit(0)).cast("long").alias("certificates"),
        F.coalesce("saldo", F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM).alias("saldo"),
    )


def certificates_per_debtor_histogram(wh: Warehouse) -> DataFrame:
    per_debtor = wh.bridge_pairs.groupBy("fk_devedor").agg(F.count(F.lit(1)).alias("certificates"))
    return per_debtor.groupBy("certificates").agg(F.count(F.lit(1)).alias("debtors"))


def multi_debtor_certificates(wh: Warehouse) -> DataFrame:
    per_cert = wh.bridge_pairs.groupBy(F.col("fk_cda").alias("num_cda")).agg(F.count(F.lit(1)).alias("_d"))
    rows = wh.fact.select("num_cda", "valor_saldo").join(per_cert, "num_cda", "left")
    out = rows.groupBy(F.coalesce("_d", F.lit(0)).cast("long").alias("debtors")).agg(
        F.count(F.lit(1)).alias("certificates"), _money_sum().alias("saldo")
    )
    return out.select("debtors", "certificates", "saldo")


# ---------------------------------------------------------------- balance concentration
def family_rows(wh: Warehouse) -> DataFrame:
    """Fact rows whose debt type has a tax family: num_cda, family, valor_saldo."""
    return wh.fact_with_types().where(F.col("family").isNotNull()).select("num_cda", "family", "valor_saldo")


def balance_percentile_buckets(wh: Warehouse, buckets: int = 100) -> DataFrame:
    """Equal-count buckets by ascending balance within each family (ties by num_cda)."""
    ranked = rank_within_groups(family_rows(wh), ["family"], ["valor_saldo", "num_cda"], "_rank", "_n",
                                upper_bound_rows=wh.fact_row_bound())
    return ranked.select(
        "num_cda", "family", "valor_saldo",
        equal_count_bucket(F.col("_rank"), F.col("_n"), buckets).alias("bucket"),
    )


def lorenz_points(bucket_sums: DataFrame, points: list[int] = CURVE_POINTS) -> DataFrame:
    """From per-(family, bucket) sums to the pivoted curve at the given points.

    ``bucket_sums`` has family, bucket, s (decimal sum); at most 100 rows per family.
    """
    running = bucket_sums.select(
        "family", "bucket",
        running_sum("s", ["family"], ["bucket"]).alias("cum"),
        F.sum("s").over(Window.partitionBy("family")).alias("total"),
    )
    shares = running.where(F.col("total") > F.lit(0)).where(F.col("bucket").isin(points)).select(
        F.col("bucket").cast("int").alias("Percentual"),
        "family",
        (F.col("cum").cast("double") * F.lit(100.0) / F.col("total").cast("double")).alias("share"),
    )
    wide = fill_missing(pivot_wide(shares, "Percentual", "family", "share", TAX_FAMILIES), TAX_FAMILIES, 0.0)
    return sorted_small(wide.select("Percentual", *TAX_FAMILIES), "Percentual")


def cumulative_balance_curve(wh: Warehouse) -> DataFrame:
    """Lorenz curve per tax family at 1, 5, ..., 100 percent of its certificates."""
    buckets = balance_percentile_buckets(wh)
    sums = buckets.groupBy("family", "bucket").agg(F.sum("valor_saldo").alias("s"))
    return lorenz_points(sums)


def gini_by_family(wh: Warehouse) -> DataFrame:
    """Gini coefficient of balances per family: sum((2i - n - 1) x_i) / (n S)."""
    # Equal balances have neighbouring ranks, so only distinct ones need an order:
    # k of them, the last at rank r, add k (2r - k - n) x.
    cells = family_rows(wh).groupBy("family", "valor_saldo").agg(F.count(F.lit(1)).alias("_k"))
    ranked = running_within_groups(cells, ["family"], ["valor_saldo"], "_k", "_line", "_r")
    weight = (F.col("_k") * (F.lit(2) * F.col("_r") - F.col("_k"))).cast("decimal(20,0)")
    saldo = F.sum(F.col("_k").cast("decimal(12,0)") * F.col("valor_saldo")).cast(MONEY_SUM)
    totals = ranked.groupBy("family").agg(
        F.sum("_k").alias("certificates"), saldo.alias("saldo"), F.sum(weight * F.col("valor_saldo")).alias("_weighted")
    )
    out = totals.withColumn("_num", F.col("_weighted") - F.col("certificates").cast("decimal(12,0)") * F.col("saldo"))
    return out.where(F.col("saldo") > F.lit(0)).select(
        "family", "certificates", "saldo",
        (F.col("_num").cast("double") / (F.col("certificates").cast("double") * F.col("saldo").cast("double")))
        .alias("gini"),
    )


def debtor_recovery_ranking(wh: Warehouse, k: int = 100) -> DataFrame:
    """The k debtors with the largest expected recovery, for collection priority.

    Expected recovery sums balance times recovery score over the debtor's
    linked fact certificates that have a score; ``unscored_saldo`` is the linked
    balance without one.  Ranked by expected recovery (descending), then id.
    """
    linked = wh.bridge_pairs.join(
        wh.fact.select(F.col("num_cda").alias("fk_cda"), "valor_saldo", "prob_recuperacao"), "fk_cda", "inner"
    )
    scored = F.col("prob_recuperacao").isNotNull()
    per_debtor = linked.groupBy(F.col("fk_devedor").alias("id_devedor")).agg(
        F.count(F.lit(1)).alias("certificates"),
        _money_sum().alias("saldo"),
        F.coalesce(F.sum(F.when(~scored, F.col("valor_saldo"))), F.lit(0)).cast(MONEY_SUM).alias("unscored_saldo"),
        F.coalesce(F.sum(F.when(scored, F.col("valor_saldo").cast("double") * F.col("prob_recuperacao"))),
                   F.lit(0.0)).alias("expected_recovery"),
    )
    order = [F.col("expected_recovery").desc(), F.col("id_devedor").asc()]
    top = per_debtor.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    names = wh.dim_debtors.select("id_devedor", "nome", "tipo_pessoa")
    # The ranked side holds at most k rows.
    return names.join(F.broadcast(ranked), "id_devedor", "inner").select(
        "rank", "id_devedor", "nome", "tipo_pessoa", "certificates", "saldo", "unscored_saldo", "expected_recovery"
    )
