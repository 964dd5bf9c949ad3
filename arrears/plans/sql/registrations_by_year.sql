SELECT ano_inscricao AS ano, count(*) AS Quantidade FROM fatos_cdas GROUP BY 1
