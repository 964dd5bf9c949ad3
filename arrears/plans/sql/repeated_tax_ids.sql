SELECT 'PF' AS kind, idpessoa AS idPessoa, numcpf AS tax_id,
       first_value(idpessoa) OVER (PARTITION BY tax_key ORDER BY line_no) AS holder_id
FROM pf_first WHERE tax_key IS NOT NULL
QUALIFY line_no <> min(line_no) OVER (PARTITION BY tax_key)
UNION ALL
SELECT 'PJ', idpessoa, numCNPJ, first_value(idpessoa) OVER (PARTITION BY tax_key ORDER BY line_no)
FROM pj_first WHERE tax_key IS NOT NULL
QUALIFY line_no <> min(line_no) OVER (PARTITION BY tax_key)
