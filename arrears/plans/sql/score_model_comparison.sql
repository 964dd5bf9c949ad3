, examples AS (
    SELECT m.versaoModelo, f.prob_recuperacao AS score, s.status_group IS NOT DISTINCT FROM 'Quitada' AS was_paid
    FROM fatos_cdas f
    JOIN (SELECT numCDA, arg_min(versaoModelo, line_no) AS versaoModelo FROM score_feed GROUP BY 1) m ON m.numCDA = f.num_cda
    LEFT JOIN statuses s ON s.id_situacao = f.fk_situacao
    WHERE f.prob_recuperacao IS NOT NULL
),
ranked AS (
    -- The mean rank of equal scores.
    SELECT *, rank() OVER (PARTITION BY versaoModelo ORDER BY score)
              + (count(*) OVER (PARTITION BY versaoModelo, score) - 1) / 2.0 AS place
    FROM examples
)
SELECT versaoModelo, count(*) AS certificates, count(*) FILTER (was_paid) AS paid, avg(score) AS mean_score,
       CASE WHEN bool_or(was_paid) AND bool_or(NOT was_paid)
            THEN (sum(place) FILTER (was_paid) - count(*) FILTER (was_paid) * (count(*) FILTER (was_paid) + 1) / 2.0)
                 / (CAST(count(*) FILTER (was_paid) AS DOUBLE) * count(*) FILTER (NOT was_paid)) END AS auc
FROM ranked GROUP BY 1
