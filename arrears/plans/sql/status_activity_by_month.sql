SELECT CAST(date_trunc('month', f.data_situacao) AS DATE) AS month, s.status_group,
       count(*) AS certificates, CAST(sum(f.valor_saldo) AS DECIMAL(25, 2)) AS saldo
FROM fatos_cdas f JOIN statuses s ON f.fk_situacao = s.id_situacao GROUP BY 1, 2
