SELECT CAST(num_cda AS VARCHAR) AS numCDA, CAST(valor_saldo AS DOUBLE) AS valor_saldo_atualizado,
       CAST(year(current_date) - ano_inscricao AS INTEGER) AS qtde_anos_idade_cda,
       fk_situacao AS agrupamento_situacao, descricao_natureza AS natureza, prob_recuperacao AS score
FROM fact_types ORDER BY ano_inscricao, num_cda LIMIT 100
