SELECT t.id_natureza, t.descricao_natureza, count(f.num_cda) AS certificates
FROM debt_types t LEFT JOIN fatos_cdas f ON f.fk_natureza = t.id_natureza
WHERE t.name_key LIKE '%taxa%' GROUP BY 1, 2
