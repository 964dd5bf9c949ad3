SELECT group_name AS name,
       CAST(round(count(*) FILTER (WHERE status_group = 'Em cobranca') * 100.0 / count(*), 5) AS DOUBLE) AS Em_cobranca,
       CAST(round(count(*) FILTER (WHERE status_group = 'Cancelada') * 100.0 / count(*), 5) AS DOUBLE) AS Cancelada,
       CAST(round(count(*) FILTER (WHERE status_group = 'Quitada') * 100.0 / count(*), 5) AS DOUBLE) AS Quitada
FROM fact_types_statuses GROUP BY name_key, group_name
