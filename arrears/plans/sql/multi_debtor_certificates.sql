SELECT coalesce(d.n, 0) AS debtors, count(*) AS certificates,
       CAST(sum(f.valor_saldo) AS DECIMAL(25, 2)) AS saldo
FROM fatos_cdas f LEFT JOIN (SELECT fk_cda, count(*) AS n FROM bridge GROUP BY 1) d ON d.fk_cda = f.num_cda
GROUP BY 1
