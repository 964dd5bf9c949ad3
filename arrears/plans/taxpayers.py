"""Jobs about the people and companies behind the debtor ids: clearance of taxpayers, and a copy of the warehouse without personal data."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.operators.dedup import keep_first
from arrears.plans.load import conform
from arrears.plans.warehouse import Warehouse, build_bridge, build_dim_debtors
from arrears.schemas import MONEY_SUM, WAREHOUSE, WAREHOUSE_ORDER
from arrears.sources.feeds import Feeds
from arrears.sources.lasting import LastingTables, Snapshot

TAX_ID_DIGITS = {"PF": 11, "PJ": 14}
SETTLED = ["Quitada", "Cancelada"]


def taxpayers(feeds: Feeds) -> DataFrame:
    """The tax id of every debtor in its full digits, also where staging blanks it because an earlier debtor has the same.

    Debtors without a tax id, or with zeros alone, are left out.
    """
    def first_rows(feed: DataFrame, tax_id: str, staged: str) -> DataFrame:
        first = keep_first(feed, ["idpessoa"], ["line_no"])
        return first.select(F.col("idpessoa").alias("idPessoa"), "descNome", F.col(tax_id).alias(staged))

    debtors = build_dim_debtors(first_rows(feeds.individuals, "numcpf", "numCPF"), first_rows(feeds.companies, "numCNPJ", "numCNPJ"))
    digits = F.regexp_replace("cpf_cnpj", "^[^1-9]+|[^0-9]", "")
    width = F.when(F.col("tipo_pessoa") == "PF", TAX_ID_DIGITS["PF"]).otherwise(TAX_ID_DIGITS["PJ"])
    return debtors.withColumn("digits", digits).where("digits <> ''").select(
        "id_devedor", "tipo_pessoa", F.lpad("digits", F.greatest(width, F.length("digits")), F.lit("0")).alias("tax_id")
    )


def tax_clearance_register(wh: Warehouse, feeds: Feeds) -> DataFrame:
    """Open certificates and balance per taxpayer, over all debtor ids with the taxpayer's tax id; clear without any.

    A certificate is open unless it is paid or cancelled. One that several ids of a taxpayer share counts once.
    """
    people = taxpayers(feeds)
    settled = wh.statuses.where(F.col("status_group").isin(SETTLED)).select(F.col("id_situacao").alias("fk_situacao"))
    unsettled = wh.fact.join(settled, "fk_situacao", "left_anti").select(F.col("num_cda").alias("fk_cda"), "valor_saldo")
    held = wh.bridge_pairs.join(unsettled, "fk_cda").join(people.withColumnRenamed("id_devedor", "fk_devedor"), "fk_devedor")
    owed = held.select("tipo_pessoa", "tax_id", "fk_cda", "valor_saldo").distinct().groupBy("tipo_pessoa", "tax_id").agg(
        F.count(F.lit(1)).alias("open_certificates"), F.sum("valor_saldo").alias("open_saldo")
    )
    ids = people.groupBy("tipo_pessoa", "tax_id").agg(F.count(F.lit(1)).alias("debtors"))
    return ids.join(owed, ["tipo_pessoa", "tax_id"], "left").select(
        "tipo_pessoa", "tax_id", "debtors", F.coalesce("open_certificates", F.lit(0)).cast("long").alias("open_certificates"),
        F.coalesce("open_saldo", F.lit(0)).cast(MONEY_SUM).alias("open_saldo"), F.col("open_certificates").isNull().alias("clear"),
    )


def pseudonym(identifier: Column | str, secret: str) -> Column:
    """A bigint that stands for a bigint: never the same for two ids, always the same for one id and secret.

    The halves of the id are mixed in eight rounds of a Feistel network keyed by the secret. That can be undone with the
    secret only. The keys of the rounds stand in the query plan, so event logs need the same protection as the secret.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    keys = F.array(*[F.lit(hashlib.sha256(f"{i}:{secret}".encode()).hexdigest()) for i in range(8)])
    value = F.col(identifier) if isinstance(identifier, str) else identifier

    def mix(halves: Column, key: Column) -> Column:
        digest = F.sha2(F.concat(key, F.hex(halves["right"])), 256)
        noise = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
        return F.struct(halves["right"].alias("left"), halves["left"].bitwiseXOR(noise).alias("right"))

    low = F.lit(0xFFFFFFFF).cast("long")
    start = F.struct(F.shiftrightunsigned(value, 32).alias("left"), value.bitwiseAND(low).alias("right"))
    return F.aggregate(keys, start, mix, lambda halves: F.shiftleft(halves["left"], 32).bitwiseOR(halves["right"]))


def write_masked_copy(tables: LastingTables, wh: Warehouse, secret: str) -> Snapshot:
    """Writes the five warehouse tables with pseudonyms for debtors and without names and tax ids.

    All five appear at once. Debtors are stored in the order of their pseudonyms, so that their place tells nothing.
    """
    seen, files = tables.current(), {}

    def write(name: str, df: DataFrame) -> DataFrame:
        files[name] = tables.write(conform(df, WAREHOUSE[name]))
        return tables.open(files[name], WAREHOUSE[name])

    write("dim_naturezas", wh.dim_debt_types)
    write("dim_situacoes", wh.dim_statuses)
    fact = write("fatos_cdas", wh.fact)
    masked = wh.dim_debtors.select(pseudonym("id_devedor", secret).alias("id_devedor"), "tipo_pessoa")
    debtors = write("dim_devedores", masked.select(
        "id_devedor", F.col("id_devedor").cast("string").alias("nome"), F.lit(None).cast("string").alias("cpf_cnpj"), "tipo_pessoa"
    ).repartitionByRange("id_devedor").sortWithinPartitions("id_devedor"))
    links = wh.staged_links.select("numCDA", pseudonym("idPessoa", secret).alias("idPessoa"))
    write("jun_cdas_devedores", build_bridge(links, fact, debtors, bound=wh.staged_links))
    return tables.commit(seen, files)


def read_masked_copy(tables: LastingTables, snapshot: Snapshot) -> Warehouse:
    return Warehouse.from_tables({name: tables.read(snapshot, name, WAREHOUSE[name]) for name in WAREHOUSE_ORDER})
