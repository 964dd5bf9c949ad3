SELECT b.fk_devedor AS id_devedor, s.id_situacao, d.nome, s.descricao_situacao AS situacao,
       count(*) AS certificates, CAST(sum(f.valor_saldo) AS DECIMAL(25, 2)) AS saldo
FROM bridge b JOIN fatos_cdas f ON b.fk_cda = f.num_cda JOIN dim_devedores d ON d.id_devedor = b.fk_devedor
JOIN dim_situacoes s ON s.id_situacao = f.fk_situacao
GROUP BY 1, 2, 3, 4
