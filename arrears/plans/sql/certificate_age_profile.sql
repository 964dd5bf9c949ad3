SELECT family, CAST(year(current_date) - ano_inscricao AS INTEGER) AS age, count(*) AS certificates,
       CAST(sum(valor_saldo) AS DECIMAL(25, 2)) AS saldo
FROM fact_types GROUP BY 1, 2
