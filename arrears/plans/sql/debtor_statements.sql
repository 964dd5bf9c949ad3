SELECT b.fk_devedor AS id_devedor, row_number() OVER lines AS line, d.nome, f.num_cda, f.ano_inscricao,
       n.descricao_natureza AS natureza, s.descricao_situacao AS situacao, f.valor_saldo,
       sum(f.valor_saldo) OVER lines AS running_saldo
FROM bridge b JOIN fatos_cdas f ON b.fk_cda = f.num_cda JOIN dim_devedores d ON d.id_devedor = b.fk_devedor
LEFT JOIN dim_naturezas n ON n.id_natureza = f.fk_natureza LEFT JOIN dim_situacoes s ON s.id_situacao = f.fk_situacao
WINDOW lines AS (PARTITION BY b.fk_devedor ORDER BY f.ano_inscricao, f.num_cda)
