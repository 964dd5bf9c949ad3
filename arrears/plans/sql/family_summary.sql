SELECT family, count(*) AS certificates, CAST(sum(valor_saldo) AS DECIMAL(25, 2)) AS saldo,
       count(prob_recuperacao) AS scored, avg(prob_recuperacao) AS mean_score
FROM fact_types GROUP BY family
