"""Declared schemas of the raw feeds, the staging tables and the warehouse tables.

Feeds are read by column name and cast to these types, so a feed whose columns
arrive in another order, or with extra columns, still binds correctly.
Table schemas double as the contract that ``create_empty_tables`` materialises
and that the load checks before writing.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DBL = T.DoubleType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(15, 2)
MONEY_SUM = T.DecimalType(25, 2)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# ---------------------------------------------------------------- raw feeds
FEEDS: dict[str, T.StructType] = {
    "certificate_feed": struct(
        ("line_no", LONG), ("numCDA", LONG), ("anoInscricao", INT), ("datCadastramento", STR),
        ("idNaturezaDivida", LONG), ("codSituacaoCDA", LONG), ("DatSituacao", TS),
        ("codFaseCobranca", LONG), ("ValSaldo", STR),
    ),
    "score_feed": struct(
        ("line_no", LONG), ("numCDA", LONG), ("probRecuperacao", DBL), ("versaoModelo", STR),
    ),
    "debtor_link_feed": struct(("numCDA", LONG), ("idPessoa", LONG), ("tipoVinculo", STR)),
    "individual_feed": struct(
        ("line_no", LONG), ("idpessoa", LONG), ("descNome", STR), ("numcpf", STR),
    ),
    "company_feed": struct(
        ("line_no", LONG), ("idpessoa", LONG), ("descNome", STR), ("numCNPJ", STR),
    ),
    "debt_type_feed": struct(
        ("line_no", LONG), ("idNaturezadivida", LONG), ("nomnaturezadivida", STR),
        ("descnaturezadivida", STR),
    ),
    "status_feed": struct(
        ("codSituacaoCDA", LONG), ("nomSituacaoCDA", STR), ("codSituacaoFiscal", LONG),
        ("codFaseCobranca", LONG), ("codExigibilidade", LONG), ("tipoSituacao", STR),
    ),
}

# ---------------------------------------------------------------- staging layer
STAGING: dict[str, T.StructType] = {
    "cda": struct(
        ("numCDA", LONG), ("anoInscricao", INT), ("datCadastramento", TS), ("idNaturezaDivida", INT),
        ("codSituacaoCDA", LONG), ("DatSituacao", TS), ("codFaseCobranca", LONG), ("ValSaldo", MONEY),
    ),
    "naturezas_divida": struct(("idNaturezaDivida", INT), ("nomNaturezaDivida", STR)),
    "situacoes_cda": struct(("codSituacaoCDA", LONG), ("nomSituacaoCDA", STR), ("tipoSituacao", STR)),
    "probabilidades": struct(("numCDA", LONG), ("probRecuperacao", DBL)),
    "cda_devedores": struct(("numCDA", LONG), ("idPessoa", LONG)),
    "devedores_pf": struct(("idPessoa", LONG), ("descNome", STR), ("numCPF", STR)),
    "devedores_pj": struct(("idPessoa", LONG), ("descNome", STR), ("numCNPJ", STR)),
}

# ---------------------------------------------------------------- warehouse (star schema)
WAREHOUSE: dict[str, T.StructType] = {
    "dim_naturezas": struct(("id_natureza", INT), ("descricao_natureza", STR)),
    "dim_situacoes": struct(("id_situacao", LONG), ("descricao_situacao", STR), ("tipo_situacao", STR)),
    "dim_devedores": struct(
        ("id_devedor", LONG), ("nome", STR), ("cpf_cnpj", STR), ("tipo_pessoa", STR),
    ),
    "fatos_cdas": struct(
        ("num_cda", LONG), ("ano_inscricao", INT), ("data_cadastramento", TS), ("data_situacao", TS),
        ("valor_saldo", MONEY), ("prob_recuperacao", DBL), ("fk_natureza", INT), ("fk_situacao", LONG),
    ),
    "jun_cdas_devedores": struct(("id_juncao", LONG), ("fk_cda", LONG), ("fk_devedor", LONG)),
}

STAGING_ORDER = ["cda", "naturezas_divida", "situacoes_cda", "probabilidades", "cda_devedores",
                 "devedores_pf", "devedores_pj"]
WAREHOUSE_ORDER = ["dim_naturezas", "dim_situacoes", "dim_devedores", "fatos_cdas", "jun_cdas_devedores"]

# Primary keys and required (NOT NULL) columns of every stored table.
PRIMARY_KEYS: dict[str, list[str]] = {
    "cda": ["numCDA"], "naturezas_divida": ["idNaturezaDivida"], "situacoes_cda": ["codSituacaoCDA"],
    "probabilidades": ["numCDA"], "devedores_pf": ["idPessoa"], "devedores_pj": ["idPessoa"],
    "dim_naturezas": ["id_natureza"], "dim_situacoes": ["id_situacao"], "dim_devedores": ["id_devedor"],
    "fatos_cdas": ["num_cda"], "jun_cdas_devedores": ["fk_cda", "fk_devedor"],
}
REQUIRED: dict[str, list[str]] = {
    "cda": ["numCDA", "anoInscricao", "idNaturezaDivida", "codSituacaoCDA", "ValSaldo"],
    "naturezas_divida": ["idNaturezaDivida", "nomNaturezaDivida"],
    "situacoes_cda": ["codSituacaoCDA", "nomSituacaoCDA"],
    "probabilidades": ["numCDA"],
    "cda_devedores": ["numCDA", "idPessoa"],
    "devedores_pf": ["idPessoa", "descNome"],
    "devedores_pj": ["idPessoa", "descNome"],
    "dim_naturezas": ["id_natureza", "descricao_natureza"],
    "dim_situacoes": ["id_situacao", "descricao_situacao"],
    "dim_devedores": ["id_devedor", "nome", "tipo_pessoa"],
    "fatos_cdas": ["num_cda", "ano_inscricao", "data_situacao", "valor_saldo", "fk_natureza", "fk_situacao"],
    "jun_cdas_devedores": ["id_juncao", "fk_cda", "fk_devedor"],
}
# Declared text widths (characters) that the load enforces: names 255, an
# individual's tax id 14, a company's 18.  The one-letter status kind is
# reported by the domain report but does not stop a load.
WIDTHS: dict[str, dict[str, int]] = {
    "naturezas_divida": {"nomNaturezaDivida": 255},
    "situacoes_cda": {"nomSituacaoCDA": 255},
    "devedores_pf": {"descNome": 255, "numCPF": 14},
    "devedores_pj": {"descNome": 255, "numCNPJ": 18},
    "dim_naturezas": {"descricao_natureza": 255},
    "dim_situacoes": {"descricao_situacao": 255},
    "dim_devedores": {"nome": 255, "cpf_cnpj": 18},
}

# The five tax families, in the order in which their name prefixes are tried.
TAX_FAMILIES = ["IPTU", "ISS", "Taxas", "Multas", "ITBI"]

#: Feed columns that no stored table needs. A delivery may lack them; they are NULL then.
UNNEEDED: dict[str, set[str]] = {
    "score_feed": {"versaoModelo"},
    "debtor_link_feed": {"tipoVinculo"},
    "debt_type_feed": {"descnaturezadivida"},
    "status_feed": {"codSituacaoFiscal", "codFaseCobranca", "codExigibilidade"},
}
