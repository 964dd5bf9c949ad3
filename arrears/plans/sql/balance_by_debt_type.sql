SELECT group_name AS name, CAST(sum(valor_saldo) AS DOUBLE) AS Saldo FROM fact_types GROUP BY name_key, group_name
