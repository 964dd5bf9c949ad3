, rules AS (
    SELECT 'pf_name' AS rule, descNome AS v FROM devedores_pf WHERE length(descNome) > 255
    UNION ALL SELECT 'pj_name', descNome FROM devedores_pj WHERE length(descNome) > 255
    UNION ALL SELECT 'pf_tax_id', numCPF FROM devedores_pf WHERE length(numCPF) > 14
    UNION ALL SELECT 'pj_tax_id', numCNPJ FROM devedores_pj WHERE length(numCNPJ) > 18
    UNION ALL SELECT 'debt_type_name', nomNaturezaDivida FROM naturezas_divida WHERE length(nomNaturezaDivida) > 255
    UNION ALL SELECT 'status_kind', tipoSituacao FROM status_feed WHERE length(tipoSituacao) <> 1
    UNION ALL SELECT 'balance', ValSaldo FROM (SELECT DISTINCT ON (line_no) * FROM certificate_feed)
        WHERE ValSaldo IS NOT NULL AND (NOT regexp_full_match(ValSaldo, '-?[0-9]+(\.[0-9]+)?')
                                        OR try_cast(ValSaldo AS DECIMAL(15, 2)) IS NULL)
), names(rule) AS (VALUES ('pf_name'), ('pj_name'), ('pf_tax_id'), ('pj_tax_id'), ('debt_type_name'), ('status_kind'), ('balance'))
SELECT n.rule, count(r.v) AS violations, min(r.v) AS example
FROM names n LEFT JOIN rules r USING (rule) GROUP BY n.rule
