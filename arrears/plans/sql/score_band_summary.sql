SELECT CAST(CASE WHEN prob_recuperacao IS NULL THEN NULL
                   ELSE least(greatest(floor(prob_recuperacao * 10), 0), 9) END AS INTEGER) AS band,
       count(*) AS certificates, CAST(sum(valor_saldo) AS DECIMAL(25, 2)) AS saldo,
       count(*) FILTER (WHERE s.status_group = 'Quitada') AS paid
FROM fatos_cdas f JOIN statuses s ON f.fk_situacao = s.id_situacao GROUP BY 1
