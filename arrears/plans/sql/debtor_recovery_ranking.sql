SELECT CAST(row_number() OVER (ORDER BY expected_recovery DESC, id_devedor) AS INTEGER) AS rank, * FROM (
    SELECT b.fk_devedor AS id_devedor, d.nome, d.tipo_pessoa, count(*) AS certificates,
           CAST(sum(f.valor_saldo) AS DECIMAL(25, 2)) AS saldo,
           CAST(coalesce(sum(f.valor_saldo) FILTER (WHERE f.prob_recuperacao IS NULL), 0) AS DECIMAL(25, 2)) AS unscored_saldo,
           coalesce(sum(CAST(f.valor_saldo AS DOUBLE) * f.prob_recuperacao), 0.0) AS expected_recovery
    FROM bridge b JOIN fatos_cdas f ON b.fk_cda = f.num_cda JOIN dim_devedores d ON d.id_devedor = b.fk_devedor
    GROUP BY 1, 2, 3
) ORDER BY expected_recovery DESC, id_devedor LIMIT 100
