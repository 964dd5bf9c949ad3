SELECT f.fk_natureza AS id_natureza, t.descricao_natureza, count(*) AS certificates,
       CAST(sum(valor_saldo) AS DECIMAL(25, 2)) AS saldo,
       CAST(coalesce(sum(valor_saldo) FILTER (WHERE prob_recuperacao IS NOT NULL), 0) AS DECIMAL(25, 2)) AS scored_saldo,
       coalesce(sum(CAST(valor_saldo AS DOUBLE) * prob_recuperacao), 0.0) AS expected
FROM fatos_cdas f JOIN debt_types t ON f.fk_natureza = t.id_natureza GROUP BY 1, 2
