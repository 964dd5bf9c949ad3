, ended AS (
    SELECT t.family, s.status_group IS NOT DISTINCT FROM 'Quitada' AS was_paid,
           datediff('month', f.data_cadastramento,
                    CASE WHEN s.status_group IN ('Quitada', 'Cancelada') THEN f.data_situacao
                         ELSE (SELECT max(data_situacao) FROM fatos_cdas) END) AS months
    FROM fatos_cdas f LEFT JOIN statuses s ON s.id_situacao = f.fk_situacao
    LEFT JOIN debt_types t ON t.id_natureza = f.fk_natureza
    WHERE f.data_cadastramento IS NOT NULL
),
steps AS (
    SELECT family, months, sum(count(*)) OVER (PARTITION BY family ORDER BY months DESC) AS at_risk,
           count(*) FILTER (was_paid) AS paid
    FROM ended WHERE months >= 0 GROUP BY family, months
)
SELECT family, CAST(months AS INTEGER) AS months, CAST(at_risk AS BIGINT) AS at_risk, paid,
       product(1 - paid / at_risk) OVER (PARTITION BY family ORDER BY months) AS unpaid_share
FROM steps WHERE paid > 0
