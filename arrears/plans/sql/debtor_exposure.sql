SELECT b.fk_devedor AS id_devedor, d.tipo_pessoa, count(*) AS certificates,
       CAST(sum(f.valor_saldo) AS DECIMAL(25, 2)) AS saldo
FROM bridge b JOIN fatos_cdas f ON b.fk_cda = f.num_cda JOIN dim_devedores d ON d.id_devedor = b.fk_devedor
GROUP BY 1, 2
