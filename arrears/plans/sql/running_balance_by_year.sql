SELECT ano, saldo, CAST(sum(saldo) OVER (ORDER BY ano) AS DECIMAL(25, 2)) AS running_saldo FROM (
    SELECT ano_inscricao AS ano, CAST(sum(valor_saldo) AS DECIMAL(25, 2)) AS saldo FROM fatos_cdas GROUP BY 1)
