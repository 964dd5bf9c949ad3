SELECT numCDA, idPessoa,
       CASE WHEN numCDA NOT IN (SELECT num_cda FROM fatos_cdas) THEN 'unknown_certificate' ELSE 'unknown_debtor' END AS reason,
       count(*) AS repeats
FROM debtor_link_feed GROUP BY numCDA, idPessoa
HAVING numCDA NOT IN (SELECT num_cda FROM fatos_cdas) OR idPessoa NOT IN (SELECT id_devedor FROM dim_devedores)
