SELECT group_name AS name,
       CASE WHEN sum(valor_saldo) <> 0 THEN CAST(round(CAST(coalesce(sum(valor_saldo) FILTER (WHERE status_group = 'Em cobranca'), 0) AS DECIMAL(38, 2)) * 100 / sum(valor_saldo), 5) AS DOUBLE) END AS Em_cobranca,
       CASE WHEN sum(valor_saldo) <> 0 THEN CAST(round(CAST(coalesce(sum(valor_saldo) FILTER (WHERE status_group = 'Cancelada'), 0) AS DECIMAL(38, 2)) * 100 / sum(valor_saldo), 5) AS DOUBLE) END AS Cancelada,
       CASE WHEN sum(valor_saldo) <> 0 THEN CAST(round(CAST(coalesce(sum(valor_saldo) FILTER (WHERE status_group = 'Quitada'), 0) AS DECIMAL(38, 2)) * 100 / sum(valor_saldo), 5) AS DOUBLE) END AS Quitada
FROM fact_types_statuses GROUP BY name_key, group_name
