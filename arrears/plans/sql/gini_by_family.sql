, ranked AS (
    SELECT family, valor_saldo, row_number() OVER (PARTITION BY family ORDER BY valor_saldo, num_cda) AS i,
           count(*) OVER (PARTITION BY family) AS n
    FROM fact_types WHERE family IS NOT NULL
)
SELECT family, count(*) AS certificates, CAST(sum(valor_saldo) AS DECIMAL(25, 2)) AS saldo,
       CAST(sum((2 * i - n - 1) * valor_saldo) AS DOUBLE) / (CAST(count(*) AS DOUBLE) * CAST(sum(valor_saldo) AS DOUBLE)) AS gini
FROM ranked GROUP BY family HAVING sum(valor_saldo) > 0
