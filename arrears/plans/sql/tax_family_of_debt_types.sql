SELECT id_natureza, descricao_natureza, family FROM debt_types
