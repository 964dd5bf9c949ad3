SELECT group_name AS name, count(*) AS Quantidade FROM fact_types GROUP BY name_key, group_name
