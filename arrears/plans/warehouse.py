"""The star schema: debt-type, status and debtor dimensions, the certificate fact
and the certificate-debtor bridge.

``Warehouse`` assembles the whole DAG lazily from a set of feeds and memoises
each table, so a report that needs the fact and two dimensions plans one query
in which every feed is scanned once per use.  A warehouse that was already
written can be wrapped with ``Warehouse.from_tables`` and queried the same way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions.text import fold, status_group, tax_family
from arrears.operators.dedup import keep_first
from arrears.operators.ranking import global_row_number
from arrears.plans import staging
from arrears.session import BROADCAST_MAX_ROWS, SMALL_TASKS, broadcast_if_small, settings, stored
from arrears.sources.feeds import Feeds


def build_dim_debt_types(staged_debt_types: DataFrame) -> DataFrame:
    return staged_debt_types.select(
        F.col("idNaturezaDivida").alias("id_natureza"), F.col("nomNaturezaDivida").alias("descricao_natureza")
    )


def build_dim_statuses(staged_statuses: DataFrame) -> DataFrame:
    return staged_statuses.select(
        F.col("codSituacaoCDA").alias("id_situacao"),
        F.col("nomSituacaoCDA").alias("descricao_situacao"),
        F.col("tipoSituacao").alias("tipo_situacao"),
    )


def build_dim_debtors(individuals: DataFrame, companies: DataFrame) -> DataFrame:
    """Individuals (PF) plus the companies (PJ) whose id no individual holds."""
    pf = individuals.select(
        F.col("idPessoa").alias("id_devedor"), F.col("descNome").alias("nome"),
        F.col("numCPF").alias("cpf_cnpj"), F.lit("PF").alias("tipo_pessoa"),
    )
    unshadowed = companies.join(individuals.select("idPessoa"), "idPessoa", "left_anti")
    pj = unshadowed.select(
        F.col("idPessoa").alias("id_devedor"), F.col("descNome").alias("nome"),
        F.col("numCNPJ").alias("cpf_cnpj"), F.lit("PJ").alias("tipo_pessoa"),
    )
    return pf.unionByName(pj)


def with_balance(certificates: DataFrame) -> DataFrame:
    """The staged certificates that become facts: those with a non-negative balance."""
    return certificates.where(F.col("ValSaldo") >= F.lit(0))


def build_fact(certificates: DataFrame, scores: DataFrame) -> DataFrame:
    """Staged certificates with a non-negative balance, each with its staged score.

    Both inputs come out of a keep-first on the certificate number, so they are
    already hash-partitioned on it and the left join adds no shuffle.
    """
    # Sort-merge on the shared hash partitioning: no exchange on either side,
    # whatever the size of the score table.
    return _fact_columns(with_balance(certificates).join(scores.hint("merge"), "numCDA", "left"))


def build_fact_in_order(certificates: DataFrame, scores: DataFrame, partitions: int) -> DataFrame:
    """``build_fact`` for stored tables, dealt out and sorted by ranges of the certificate number.

    Both tables must hold each number once, and none that is NULL. Their rows are shuffled together, and only once: a
    score lands next to its certificate, where the sorted fact is written.
    """
    rows = with_balance(certificates).unionByName(scores, allowMissingColumns=True).repartitionByRange(partitions, "numCDA")
    score = F.max("probRecuperacao").over(Window.partitionBy("numCDA"))
    # Only rows of certificates have a balance.
    scored = rows.withColumn("probRecuperacao", score).where(F.col("ValSaldo").isNotNull())
    return _fact_columns(scored).sortWithinPartitions("num_cda")


def _fact_columns(scored: DataFrame) -> DataFrame:
    return scored.select(
        F.col("numCDA").alias("num_cda"),
        F.col("anoInscricao").alias("ano_inscricao"),
        F.col("datCadastramento").alias("data_cadastramento"),
        F.col("DatSituacao").alias("data_situacao"),
        F.col("ValSaldo").alias("valor_saldo"),
        F.col("probRecuperacao").alias("prob_recuperacao"),
        F.col("idNaturezaDivida").alias("fk_natureza"),
        F.col("codSituacaoCDA").alias("fk_situacao"),
    )


def bridge_pairs(links: DataFrame, fact: DataFrame, debtors: DataFrame) -> DataFrame:
    """Distinct link pairs whose certificate is in the fact and whose debtor is in the dimension.

    Two semi-joins; the debtor side is skewed (a few debtors carry many links),
    which adaptive execution splits at run time.
    """
    pairs = links.select(F.col("numCDA").alias("fk_cda"), F.col("idPessoa").alias("fk_devedor")).distinct()
    with_cert = pairs.join(fact.select(F.col("num_cda").alias("fk_cda")), "fk_cda", "left_semi")
    return with_cert.join(
        debtors.select(F.col("id_devedor").alias("fk_devedor")), "fk_devedor", "left_semi"
    ).select("fk_cda", "fk_devedor")


def build_bridge(links: DataFrame, fact: DataFrame, debtors: DataFrame, bound: DataFrame | None = None) -> DataFrame:
    """The bridge with ``id_juncao`` numbering pairs 1..N in (fk_cda, fk_devedor) order.

    ``bound`` is a plain scan of the link table: the pairs are at most its rows,
    which decides between a single-task and a range-partitioned numbering
    without running the pair computation twice.
    """
    pairs = bridge_pairs(links, fact, debtors)
    numbered = global_row_number(pairs, ["fk_cda", "fk_devedor"], col="id_juncao",
                                 upper_bound_rows=bound.count() if bound is not None else None)
    return numbered.select(F.col("id_juncao").cast("long"), "fk_cda", "fk_devedor")


def classify_debt_types(dim: DataFrame) -> DataFrame:
    """Debt types with tax family, folded name and the label of their folded-name group."""
    classified = dim.withColumn("family", tax_family("descricao_natureza")).withColumn(
        "name_key", fold("descricao_natureza")
    )
    labels = keep_first(classified, ["name_key"], ["id_natureza"]).select(
        "name_key", F.col("descricao_natureza").alias("group_name")
    )
    return classified.join(labels, "name_key", "inner").select(
        "id_natureza", "descricao_natureza", "family", "name_key", "group_name"
    )


class Warehouse:
    """Lazily built staging and warehouse tables of one delivery of feeds."""

    def __init__(
        self,
        feeds: Feeds | None = None,
        tables: dict[str, DataFrame] | None = None,
        loaders: dict[str, Callable[[], DataFrame]] | None = None,
    ):
        self.feeds = feeds
        self.validate = True
        self._tables = dict(tables or {})
        self._loaders = dict(loaders or {})

    @classmethod
    def from_feeds(cls, feeds: Feeds, validate: bool = True) -> "Warehouse":
        """Tables built from feeds; ``validate=False`` leaves key checks to the caller."""
        wh = cls(feeds=feeds)
        wh.validate = validate
        return wh

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "Warehouse":
        """Wraps tables that were already written (staging and/or warehouse names)."""
        return cls(tables=tables)

    @classmethod
    def from_loaders(cls, loaders: dict[str, Callable[[], DataFrame]]) -> "Warehouse":
        """Stored tables opened only when a report first uses them."""
        return cls(loaders=loaders)

    def _table(self, name: str, build) -> DataFrame:
        if name not in self._tables:
            loader = self._loaders.get(name)
            self._tables[name] = loader() if loader is not None else build()
        return self._tables[name]

    def has(self, name: str) -> bool:
        return name in self._tables or name in self._loaders

    # ------------------------------------------------------------ staging
    @property
    def staged_debt_types(self) -> DataFrame:
        return self._table("naturezas_divida", lambda: staging.stage_debt_types(self.feeds.debt_types))

    @property
    def crosswalk(self) -> DataFrame:
        return self._table("debt_type_crosswalk", lambda: staging.debt_type_crosswalk(self.feeds.debt_types))

    @property
    def staged_statuses(self) -> DataFrame:
        return self._table("situacoes_cda", lambda: staging.stage_statuses(self.feeds.statuses, self.validate))

    @property
    def staged_scores(self) -> DataFrame:
        return self._table("probabilidades", lambda: staging.stage_scores(self.feeds.scores))

    @property
    def staged_links(self) -> DataFrame:
        return self._table("cda_devedores", lambda: staging.stage_links(self.feeds.links))

    @property
    def staged_individuals(self) -> DataFrame:
        return self._table("devedores_pf", lambda: staging.stage_individuals(self.feeds.individuals))

    @property
    def staged_companies(self) -> DataFrame:
        return self._table("devedores_pj", lambda: staging.stage_companies(self.feeds.companies))

    @property
    def staged_certificates(self) -> DataFrame:
        return self._table(
            "cda",
            lambda: staging.stage_certificates(self.feeds.certificates, self.crosswalk, bound=self.feeds.debt_types),
        )

    # ------------------------------------------------------------ star schema
    @property
    def dim_debt_types(self) -> DataFrame:
        return self._table("dim_naturezas", lambda: build_dim_debt_types(self.staged_debt_types))

    @property
    def dim_statuses(self) -> DataFrame:
        return self._table("dim_situacoes", lambda: build_dim_statuses(self.staged_statuses))

    @property
    def dim_debtors(self) -> DataFrame:
        return self._table(
            "dim_devedores", lambda: build_dim_debtors(self.staged_individuals, self.staged_companies)
        )

    @property
    def fact(self) -> DataFrame:
        return self._table("fatos_cdas", lambda: build_fact(self.staged_certificates, self.staged_scores))

    @property
    def bridge_pairs(self) -> DataFrame:
        if self.has("jun_cdas_devedores"):
            return self.bridge.select("fk_cda", "fk_devedor")
        return self._table(
            "_bridge_pairs", lambda: bridge_pairs(self.staged_links, self.balances, self.debtor_ids)
        )

    @property
    def bridge(self) -> DataFrame:
        return self._table(
            "jun_cdas_devedores",
            lambda: build_bridge(self.staged_links, self.balances, self.debtor_ids, bound=self._source("links")),
        )

    @property
    def balances(self) -> DataFrame:
        """Number and balance of every fact certificate, without looking up its score where the fact isn't stored."""
        if self.feeds is None or "fatos_cdas" in self._loaders:
            return self.fact.select("num_cda", "valor_saldo")
        return with_balance(self.staged_certificates).select(
            F.col("numCDA").alias("num_cda"), F.col("ValSaldo").alias("valor_saldo")
        )

    @property
    def debtor_ids(self) -> DataFrame:
        """The ids of all debtors; an id may repeat."""
        if self.feeds is None or "dim_devedores" in self._loaders:
            return self.dim_debtors.select("id_devedor")
        individuals, companies = self.feeds.individuals, self.feeds.companies
        return individuals.select(F.col("idpessoa").alias("id_devedor")).unionByName(
            companies.select(F.col("idpessoa").alias("id_devedor"))
        )

    def with_stored_fact(self) -> "Warehouse":
        """The same tables with the fact written once, for callers that read it many times."""
        if self.feeds is None or "fatos_cdas" in self._loaders:
            return self
        with settings(self.feeds.spark, SMALL_TASKS):
            fact = stored(self.fact, "fact")
        same = Warehouse(self.feeds, {k: v for k, v in self._tables.items() if not k.startswith("_")} | {"fatos_cdas": fact},
                         self._loaders | {"fatos_cdas": lambda: fact})
        same.validate = self.validate
        return same

    _SOURCES = {
        "debt_types": ("dim_naturezas", "naturezas_divida", "debt_type_feed"),
        "statuses": ("dim_situacoes", "situacoes_cda", "status_feed"),
        "links": ("cda_devedores", None, "debtor_link_feed"),
        "fact": ("fatos_cdas", "cda", "certificate_feed"),
    }

    def fact_row_bound(self) -> int | None:
        """An upper bound on the fact's rows from a plain scan (file footers), if one is at hand."""
        source = self._source("fact")
        return source.count() if source is not None else None

    def _source(self, kind: str) -> DataFrame | None:
        """The stored table or raw feed a dimension is derived from (a plain scan), if any."""
        built, staged, feed = self._SOURCES[kind]
        for name in (built, staged):
            if name and name in self._loaders:
                return self._table(name, lambda: None)
        if self.feeds is not None and self.feeds.feed_dir:
            return self.feeds[feed]
        for name in (built, staged):
            if name and name in self._tables:
                return self._tables[name]
        return None

    # ------------------------------------------------------------ classified dimensions
    @property
    def debt_types(self) -> DataFrame:
        """Debt-type dimension with its tax family and its folded-name group.

        ``name_key`` is the folded name; ``group_name`` is the spelling of the
        lowest id sharing that key, used as the report label.  Broadcast after a
        row-count check.
        """
        def build():
            if "debt_type_groups" in self._loaders:
                groups = self._table("debt_type_groups", lambda: None)
                return broadcast_if_small(groups, bound=groups)
            source = self._source("debt_types")
            small = (source if source is not None else self.dim_debt_types).count() <= BROADCAST_MAX_ROWS
            joined = classify_debt_types(self.dim_debt_types)
            return F.broadcast(joined) if small else joined
        return self._table("_debt_types", build)

    @property
    def statuses(self) -> DataFrame:
        """Status dimension with its status group, broadcast after a row-count check."""
        def build():
            dim = self.dim_statuses.withColumn("status_group", status_group("descricao_situacao"))
            return broadcast_if_small(dim, bound=self._source("statuses"))
        return self._table("_statuses", build)

    def fact_with_types(self) -> DataFrame:
        """Fact rows with debt-type name, family and group label (inner join)."""
        types = self.debt_types.select(
            F.col("id_natureza").alias("fk_natureza"), "descricao_natureza", "family", "name_key", "group_name"
        )
        return self.fact.join(types, "fk_natureza", "inner")

    def fact_with_types_and_statuses(self) -> DataFrame:
        statuses = self.statuses.select(
            F.col("id_situacao").alias("fk_situacao"), "descricao_situacao", "status_group"
        )
        return self.fact_with_types().join(statuses, "fk_situacao", "inner")
