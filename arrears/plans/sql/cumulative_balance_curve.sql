, buckets AS (
    SELECT family, valor_saldo, ntile(100) OVER (PARTITION BY family ORDER BY valor_saldo, num_cda) AS bucket
    FROM fact_types WHERE family IS NOT NULL
), sums AS (
    SELECT family, bucket, sum(valor_saldo) AS s FROM buckets GROUP BY 1, 2
), shares AS (
    SELECT family, bucket,
           CAST(sum(s) OVER (PARTITION BY family ORDER BY bucket) AS DOUBLE) * 100.0
               / CAST(sum(s) OVER (PARTITION BY family) AS DOUBLE) AS share,
           sum(s) OVER (PARTITION BY family) AS total
    FROM sums
), points AS (
    SELECT * FROM shares WHERE total > 0 AND (bucket = 1 OR bucket % 5 = 0)
)
SELECT CAST(bucket AS INTEGER) AS Percentual,
       coalesce(max(share) FILTER (WHERE family = 'IPTU'), 0.0) AS IPTU,
       coalesce(max(share) FILTER (WHERE family = 'ISS'), 0.0) AS ISS,
       coalesce(max(share) FILTER (WHERE family = 'Taxas'), 0.0) AS Taxas,
       coalesce(max(share) FILTER (WHERE family = 'Multas'), 0.0) AS Multas,
       coalesce(max(share) FILTER (WHERE family = 'ITBI'), 0.0) AS ITBI
FROM points GROUP BY bucket
