SELECT pf.idPessoa AS id_devedor, pf.descNome AS individual_name, pj.descNome AS company_name,
       (SELECT count(DISTINCT l.numCDA) FROM debtor_link_feed l
        WHERE l.idPessoa = pf.idPessoa AND l.numCDA IN (SELECT num_cda FROM fatos_cdas)) AS linked_certificates
FROM devedores_pf pf JOIN devedores_pj pj ON pf.idPessoa = pj.idPessoa
