"""Staging: one cleaned table per raw feed.

Every function maps feed DataFrames to the staged DataFrame lazily; nothing is
collected.  "First" always means smallest ``line_no``; rows that share a
``line_no`` are identical re-deliveries, so any of them may be kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions.parsing import floor_timestamp, parse_registration_date, round_balance
from arrears.functions.text import strip_leading_zeros
from arrears.operators.dedup import blank_repeated, keep_first
from arrears.operators.quality import check_unique
from arrears.session import broadcast_if_small


class DuplicateKeyError(ValueError):
    """A feed that must not repeat a key does."""


def stage_debt_types(debt_type_feed: DataFrame) -> DataFrame:
    """One row per exact name, numbered 1..N by the name's first line in the feed.

    The debt-type feed is a code list (tens of rows), so the numbering window
    over its distinct names runs in one task by design.
    """
    first_seen = debt_type_feed.groupBy("nomnaturezadivida").agg(F.min("line_no").alias("_first"))
    numbered = first_seen.withColumn(
        "idNaturezaDivida", F.row_number().over(Window.orderBy("_first")).cast("int")
    )
    return numbered.select("idNaturezaDivida", F.col("nomnaturezadivida").alias("nomNaturezaDivida"))


def debt_type_crosswalk(debt_type_feed: DataFrame) -> DataFrame:
    """Old debt-type id to the canonical id of its name (a repeated old id takes its last row)."""
    names = stage_debt_types(debt_type_feed).select(
        F.col("nomNaturezaDivida").alias("_name"), F.col("idNaturezaDivida").alias("new_id")
    )
    last_row = keep_first(debt_type_feed, ["idNaturezadivida"], [F.col("line_no").desc()]).select(
        F.col("idNaturezadivida").alias("old_id"), F.col("nomnaturezadivida").alias("_name")
    )
    return last_row.join(names, "_name", "inner").select("old_id", "new_id")


def stage_statuses(status_feed: DataFrame, validate: bool = True) -> DataFrame:
    """The status list as delivered (code, name, kind); a repeated code is an error."""
    staged = status_feed.select("codSituacaoCDA", "nomSituacaoCDA", "tipoSituacao")
    if validate:
        repeated = check_unique(staged, ["codSituacaoCDA"], "situacoes_cda").count()
        if repeated:
            raise DuplicateKeyError(f"status_feed repeats {repeated} status code(s)")
    return staged


def stage_scores(score_feed: DataFrame) -> DataFrame:
    """The first score row per certificate number (a NULL first score stays NULL)."""
    first = keep_first(score_feed, ["numCDA"], ["line_no"])
    return first.select("numCDA", "probRecuperacao")


def stage_links(link_feed: DataFrame) -> DataFrame:
    """Certificate-debtor pairs as delivered, repeats and orphans kept."""
    return link_feed.select("numCDA", "idPessoa")


def _stage_debtors(feed: DataFrame, tax_in: str, tax_out: str) -> DataFrame:
    first = keep_first(feed, ["idpessoa"], ["line_no"])
    blanked = blank_repeated(first, tax_in, "line_no", strip_leading_zeros)
    return blanked.select(
        F.col("idpessoa").alias("idPessoa"), "descNome", F.col(tax_in).alias(tax_out)
    )


def stage_individuals(individual_feed: DataFrame) -> DataFrame:
    """First row per id, then a CPF already held by an earlier individual becomes NULL."""
    return _stage_debtors(individual_feed, "numcpf", "numCPF")


def stage_companies(company_feed: DataFrame) -> DataFrame:
    """First row per id, then a CNPJ already held by an earlier company becomes NULL."""
    return _stage_debtors(company_feed, "numCNPJ", "numCNPJ")


def chosen_certificate_rows(certificate_feed: DataFrame) -> DataFrame:
    """The raw feed row chosen for each certificate number (smallest line_no)."""
    return keep_first(certificate_feed, ["numCDA"], ["line_no"])


def stage_certificates(certificate_feed: DataFrame, crosswalk: DataFrame, bound: DataFrame | None = None) -> DataFrame:
    """One row per number: dates parsed and floored, balance in cents, canonical debt type.

    ``bound`` is the debt-type feed the crosswalk comes from: counting its
    footers bounds the crosswalk's size for the broadcast check.
    """
    xwalk = broadcast_if_small(crosswalk, bound=bound)
    joined = certificate_feed.join(xwalk, certificate_feed.idNaturezaDivida == xwalk.old_id, "left")
    # Cleaned before the first rows are chosen: dates and balances take less room in the shuffle than their texts.
    cleaned = joined.select(
        "line_no",
        "numCDA",
        "anoInscricao",
        floor_timestamp(parse_registration_date("datCadastramento")).alias("datCadastramento"),
        F.col("new_id").cast("int").alias("idNaturezaDivida"),
        "codSituacaoCDA",
        "DatSituacao",
        "codFaseCobranca",
        round_balance("ValSaldo").alias("ValSaldo"),
    )
    return keep_first(cleaned, ["numCDA"], ["line_no"]).drop("line_no")
