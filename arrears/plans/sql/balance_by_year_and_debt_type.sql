SELECT ano_inscricao AS ano, fk_natureza AS id_natureza, count(*) AS certificates,
       CAST(sum(valor_saldo) AS DECIMAL(25, 2)) AS saldo
FROM fatos_cdas GROUP BY 1, 2
