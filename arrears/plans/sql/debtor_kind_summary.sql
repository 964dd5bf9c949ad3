SELECT d.tipo_pessoa, d.debtors, coalesce(l.linked_debtors, 0) AS linked_debtors,
       coalesce(c.certificates, 0) AS certificates, CAST(coalesce(c.saldo, 0) AS DECIMAL(25, 2)) AS saldo
FROM (SELECT tipo_pessoa, count(*) AS debtors FROM dim_devedores GROUP BY 1) d
LEFT JOIN (SELECT tipo_pessoa, count(*) AS linked_debtors FROM dim_devedores
           WHERE id_devedor IN (SELECT fk_devedor FROM bridge) GROUP BY 1) l USING (tipo_pessoa)
LEFT JOIN (SELECT k.tipo_pessoa, count(*) AS certificates, sum(f.valor_saldo) AS saldo
           FROM (SELECT DISTINCT b.fk_cda, d.tipo_pessoa FROM bridge b JOIN dim_devedores d ON d.id_devedor = b.fk_devedor) k
           JOIN fatos_cdas f ON f.num_cda = k.fk_cda GROUP BY 1) c USING (tipo_pessoa)
