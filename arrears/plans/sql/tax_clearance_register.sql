, first_tax_ids AS (
    SELECT idpessoa AS id_devedor, 'PF' AS tipo_pessoa, 11 AS width, numcpf AS tax_text FROM pf_first
    UNION ALL
    SELECT idpessoa, 'PJ', 14, numCNPJ FROM pj_first WHERE idpessoa NOT IN (SELECT idpessoa FROM pf_first)
),
taxpayers AS (
    SELECT id_devedor, tipo_pessoa, CASE WHEN length(digits) < width THEN lpad(digits, width, '0') ELSE digits END AS tax_id
    FROM (SELECT *, ltrim(regexp_replace(tax_text, '[^0-9]', '', 'g'), '0') AS digits FROM first_tax_ids)
    WHERE digits <> ''
),
open_debts AS (
    SELECT DISTINCT t.tipo_pessoa, t.tax_id, f.num_cda, f.valor_saldo
    FROM taxpayers t JOIN bridge b ON b.fk_devedor = t.id_devedor JOIN fatos_cdas f ON f.num_cda = b.fk_cda
    LEFT JOIN statuses s ON s.id_situacao = f.fk_situacao
    WHERE coalesce(s.status_group, '') NOT IN ('Quitada', 'Cancelada')
)
SELECT t.tipo_pessoa, t.tax_id, t.debtors, coalesce(o.n, 0) AS open_certificates,
       CAST(coalesce(o.saldo, 0) AS DECIMAL(25, 2)) AS open_saldo, o.n IS NULL AS clear
FROM (SELECT tipo_pessoa, tax_id, count(*) AS debtors FROM taxpayers GROUP BY ALL) t
LEFT JOIN (SELECT tipo_pessoa, tax_id, count(*) AS n, sum(valor_saldo) AS saldo FROM open_debts GROUP BY ALL) o USING (tipo_pessoa, tax_id)
