SELECT num_cda, family, valor_saldo,
       CAST(ntile(100) OVER (PARTITION BY family ORDER BY valor_saldo, num_cda) AS INTEGER) AS bucket
FROM fact_types WHERE family IS NOT NULL
