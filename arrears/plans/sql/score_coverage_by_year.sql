SELECT ano_inscricao AS ano, count(*) AS certificates, count(prob_recuperacao) AS scored,
       CAST(100.0 AS DOUBLE) * count(prob_recuperacao) / count(*) AS coverage
FROM fatos_cdas GROUP BY 1
