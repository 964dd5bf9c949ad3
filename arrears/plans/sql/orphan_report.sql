SELECT 'certificate_debt_type' AS relation, count(*) AS orphan_rows, count(DISTINCT idNaturezaDivida) AS orphan_keys
FROM cert_first WHERE idNaturezaDivida NOT IN (SELECT old_id FROM debt_type_crosswalk)
UNION ALL
SELECT 'certificate_status', count(*), count(DISTINCT codSituacaoCDA) FROM cda
WHERE codSituacaoCDA NOT IN (SELECT codSituacaoCDA FROM status_feed)
UNION ALL
SELECT 'score_certificate', count(*), count(DISTINCT numCDA) FROM probabilidades WHERE numCDA NOT IN (SELECT numCDA FROM cda)
UNION ALL
SELECT 'link_certificate', count(*), count(DISTINCT numCDA) FROM (SELECT DISTINCT numCDA, idPessoa FROM debtor_link_feed)
WHERE numCDA NOT IN (SELECT num_cda FROM fatos_cdas)
UNION ALL
SELECT 'link_debtor', count(*), count(DISTINCT idPessoa) FROM (SELECT DISTINCT numCDA, idPessoa FROM debtor_link_feed)
WHERE numCDA IN (SELECT num_cda FROM fatos_cdas) AND idPessoa NOT IN (SELECT id_devedor FROM dim_devedores)
