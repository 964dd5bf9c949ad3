"""Portfolio studies: changes between two deliveries, statements, recovery times and scoring models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrears.functions.text import decomposition_table, fold_text
from arrears.operators.dedup import keep_first
from arrears.operators.ranking import running_within_groups
from arrears.plans.reports import check_search_arguments, money_bound
from arrears.plans.warehouse import Warehouse
from arrears.schemas import MONEY_SUM


def _certificates(wh: Warehouse) -> DataFrame:
    """The certificates that make up the fact; reports that need no scores skip joining them."""
    return wh.staged_certificates.where(F.col("ValSaldo") >= 0)


def status_transition_matrix(earlier: Warehouse, later: Warehouse) -> DataFrame:
    """Certificates by status group in an earlier and a later delivery.

    ``none`` stands for a status without group, ``absent`` for a certificate that one delivery lacks.
    """
    def groups(wh: Warehouse, name: str) -> DataFrame:
        statuses = wh.statuses.select(F.col("id_situacao").alias("codSituacaoCDA"), "status_group")
        rows = _certificates(wh).join(statuses, "codSituacaoCDA", "left")
        return rows.select("numCDA", F.coalesce("status_group", F.lit("none")).alias(name))

    both = groups(earlier, "from_group").join(groups(later, "to_group"), "numCDA", "full")
    sides = [F.coalesce(side, F.lit("absent")).alias(side) for side in ("from_group", "to_group")]
    return both.select(*sides).groupBy("from_group", "to_group").agg(F.count(F.lit(1)).alias("certificates"))


def balance_rollforward(earlier: Warehouse, later: Warehouse) -> DataFrame:
    """How the balance of each debt type came from the earlier to the later delivery.

    opening - removed + added + increased - decreased = closing. A certificate that moved to another debt type is
    removed from one and added to the other.
    """
    def balances(wh: Warehouse, name: str) -> DataFrame:
        return _certificates(wh).select("numCDA", F.col("idNaturezaDivida").alias("id_natureza"), F.col("ValSaldo").alias(name))

    rows = balances(earlier, "before").join(balances(later, "after"), ["numCDA", "id_natureza"], "full")
    before, after = F.col("before"), F.col("after")
    parts = {
        "opening": before,
        "removed": F.when(after.isNull(), before),
        "added": F.when(before.isNull(), after),
        "increased": F.when(after > before, after - before),
        "decreased": F.when(after < before, before - after),
        "closing": after,
    }
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM).alias(name) for name, c in parts.items()]
    return rows.groupBy("id_natureza").agg(*sums).join(earlier.dim_debt_types, "id_natureza").select(
        "id_natureza", "descricao_natureza", *parts
    )


def debtor_statements(wh: Warehouse) -> DataFrame:
    """Every debtor's certificates by year and number, with a running balance."""
    fact = wh.fact.select("num_cda", "ano_inscricao", "valor_saldo", "fk_natureza", "fk_situacao")
    types = wh.debt_types.select(F.col("id_natureza").alias("fk_natureza"), F.col("descricao_natureza").alias("natureza"))
    statuses = wh.statuses.select(F.col("id_situacao").alias("fk_situacao"), F.col("descricao_situacao").alias("situacao"))
    debtors = wh.dim_debtors.select("id_devedor", "nome")
    pairs = wh.bridge_pairs.select(F.col("fk_cda").alias("num_cda"), F.col("fk_devedor").alias("id_devedor"))
    rows = pairs.join(fact, "num_cda").join(types, "fk_natureza", "left").join(statuses, "fk_situacao", "left")
    lines = running_within_groups(
        rows.join(debtors, "id_devedor"), ["id_devedor"], ["ano_inscricao", "num_cda"], "valor_saldo", "line", "running_saldo"
    )
    return lines.select(
        "id_devedor", "line", "nome", "num_cda", "ano_inscricao", "natureza", "situacao", "valor_saldo",
        F.col("running_saldo").cast(MONEY_SUM).alias("running_saldo"),
    )


def time_to_payment_curve(wh: Warehouse) -> DataFrame:
    """Kaplan-Meier estimate per tax family: the share of debts still unpaid so many months after registration.

    Cancelled debts leave the estimate when they are cancelled, open ones at the latest status date of the portfolio.
    """
    latest = wh.fact.agg(F.max("data_situacao")).first()[0]
    statuses = wh.statuses.select(F.col("id_situacao").alias("fk_situacao"), "status_group")
    types = wh.debt_types.select(F.col("id_natureza").alias("fk_natureza"), "family")
    rows = wh.fact.where("data_cadastramento IS NOT NULL").join(statuses, "fk_situacao", "left").join(types, "fk_natureza", "left")
    end = F.when(F.col("status_group").isin("Quitada", "Cancelada"), F.col("data_situacao")).otherwise(
        F.lit(latest).cast("timestamp_ntz")
    )
    month = lambda c: F.year(c) * 12 + F.month(c)
    paid = F.count_if(F.coalesce(F.col("status_group") == "Quitada", F.lit(False)))
    # From here on there is one row per family and month.
    ended = (
        rows.select("family", "status_group", (month(end) - month(F.col("data_cadastramento"))).alias("months"))
        .where("months >= 0")
        .groupBy("family", "months")
        .agg(F.count(F.lit(1)).alias("n"), paid.alias("paid"))
    )
    longest_first = Window.partitionBy("family").orderBy(F.desc("months"))
    steps = ended.withColumn("at_risk", F.sum("n").over(longest_first)).where("paid > 0")
    share = F.product(1 - F.col("paid") / F.col("at_risk")).over(Window.partitionBy("family").orderBy("months"))
    return steps.select("family", "months", "at_risk", "paid", share.alias("unpaid_share"))


def score_model_comparison(wh: Warehouse, score_feed: DataFrame) -> DataFrame:
    """How well each scoring model's scores tell paid certificates from unpaid ones (area under the ROC curve)."""
    models = keep_first(score_feed, ["numCDA"], ["line_no"]).select(F.col("numCDA").alias("num_cda"), "versaoModelo")
    statuses = wh.statuses.select(F.col("id_situacao").alias("fk_situacao"), "status_group")
    rows = wh.fact.where("prob_recuperacao IS NOT NULL").join(models, "num_cda").join(statuses, "fk_situacao", "left")
    paid = F.coalesce(F.col("status_group") == "Quitada", F.lit(False))
    by_score = rows.groupBy("versaoModelo", F.col("prob_recuperacao").alias("score")).agg(
        F.count_if(paid).alias("paid"), F.count_if(~paid).alias("unpaid")
    )
    # Unpaid ones up to and including each score; of equal scores half count as lower.
    ranked = running_within_groups(by_score, ["versaoModelo"], ["score"], "unpaid", "_line", "unpaid_so_far")
    halves = F.sum(F.col("paid").cast("decimal(38,0)") * (2 * F.col("unpaid_so_far") - F.col("unpaid")))
    total = ranked.groupBy("versaoModelo").agg(
        F.sum(F.col("paid") + F.col("unpaid")).alias("certificates"), F.sum("paid").alias("paid"), F.sum("unpaid").alias("_unpaid"),
        halves.cast("double").alias("_halves"), F.sum(F.col("score") * (F.col("paid") + F.col("unpaid"))).alias("_sum"),
    )
    pairs = F.col("paid").cast("double") * F.col("_unpaid")
    return total.select(
        "versaoModelo", "certificates", "paid", (F.col("_sum") / F.col("certificates")).alias("mean_score"),
        F.when(pairs > 0, F.col("_halves") / 2 / pairs).alias("auc"),
    )


POSITIONS = """
SELECT d.id_devedor, s.id_situacao, d.nome, s.descricao_situacao AS situacao,
       count(*) AS certificates, CAST(sum(f.valor_saldo) AS DECIMAL(25, 2)) AS saldo
FROM warehouse.fatos_cdas f
JOIN warehouse.jun_cdas_devedores j ON j.fk_cda = f.num_cda
JOIN warehouse.dim_devedores d ON d.id_devedor = j.fk_devedor
JOIN warehouse.dim_situacoes s ON s.id_situacao = f.fk_situacao
JOIN warehouse.dim_naturezas t ON t.id_natureza = f.fk_natureza
WHERE (:minAno IS NULL OR f.ano_inscricao >= :minAno) AND (:maxAno IS NULL OR f.ano_inscricao <= :maxAno)
  AND (:minSaldo IS NULL OR f.valor_saldo >= :minSaldo) AND (:maxSaldo IS NULL OR f.valor_saldo <= :maxSaldo)
  AND (:natureza IS NULL OR lower(regexp_replace(translate(t.descricao_natureza, :accented, :plain), :marks, '')) LIKE :natureza)
GROUP BY d.id_devedor, s.id_situacao, d.nome, s.descricao_situacao
"""


def debtor_status_positions(spark: SparkSession, minAno=None, maxAno=None, minSaldo=None, maxSaldo=None, natureza: str = "") -> DataFrame:
    """Certificates and balance per debtor and status from the tables ``warehouse.*``, within chosen years, balances and debt types.

    The arguments are those of the certificate search. They reach the statement as parameters only.
    """
    check_search_arguments(minSaldo, maxSaldo, minAno, maxAno)
    name = "%" + fold_text(natureza).replace("\\", "\\\\") + "%" if natureza else None
    values = {"minAno": minAno, "maxAno": maxAno, "minSaldo": money_bound(minSaldo), "maxSaldo": money_bound(maxSaldo), "natureza": name}
    accented, plain = decomposition_table()
    return spark.sql(POSITIONS, args={**values, "accented": accented, "plain": plain, "marks": r"\p{M}"})


def delivery_change_log(earlier: Warehouse, later: Warehouse) -> DataFrame:
    """One row per certificate of both deliveries and column whose staged value differs, with both values as text.

    Registration dates count by day, since a delivery may leave out the time.
    """
    moment = F.col("DatSituacao").cast("string")
    as_text = {
        "datCadastramento": F.col("datCadastramento").cast("date").cast("string"),
        "DatSituacao": F.rpad(F.concat(moment, F.when(F.contains(moment, F.lit(".")), "").otherwise(".")), 26, "0"),
    }
    columns = ["anoInscricao", "datCadastramento", "idNaturezaDivida", "codSituacaoCDA", "DatSituacao", "codFaseCobranca", "ValSaldo"]

    def values(wh: Warehouse, name: str) -> DataFrame:
        texts = [as_text.get(c, F.col(c).cast("string")).alias(c) for c in columns]
        return wh.staged_certificates.select("numCDA", F.struct(*texts).alias(name))

    both = values(earlier, "old").join(values(later, "new"), "numCDA")
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value")) for c in columns]
    changed = F.filter(F.array(*pairs), lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))
    return both.select("numCDA", F.inline(changed))


def debtor_payment_history(earlier: Warehouse, later: Warehouse) -> DataFrame:
    """Paid certificates per debtor and year of their status date. The later delivery's state counts where it has one."""
    gone = earlier.staged_certificates.join(later.staged_certificates.select("numCDA"), "numCDA", "left_anti")
    paid = later.statuses.where(F.col("status_group") == "Quitada").select(F.col("id_situacao").alias("codSituacaoCDA"))
    certificates = later.staged_certificates.unionByName(gone).where(F.col("ValSaldo") >= 0).join(paid, "codSituacaoCDA", "left_semi")
    links = later.staged_links.select("numCDA", F.col("idPessoa").alias("id_devedor")).distinct()
    # Debtors with very many certificates are summed up before they meet their name.
    sums = certificates.select("numCDA", F.year("DatSituacao").alias("ano_pagamento"), "ValSaldo").join(links, "numCDA").groupBy(
        "id_devedor", "ano_pagamento"
    ).agg(F.count(F.lit(1)).alias("certificates"), F.sum("ValSaldo").cast(MONEY_SUM).alias("saldo"))
    named = sums.join(later.dim_debtors.select("id_devedor", "nome"), "id_devedor")
    return named.select("id_devedor", "ano_pagamento", "nome", "certificates", "saldo")
