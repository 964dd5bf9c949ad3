, lines AS (
    SELECT *, row_number() OVER (PARTITION BY numCDA ORDER BY line_no) AS rn,
           CASE WHEN regexp_full_match(ValSaldo, '-?[0-9]+(\.[0-9]+)?') THEN try_cast(ValSaldo AS DECIMAL(15, 2)) END AS bal
    FROM (SELECT DISTINCT ON (line_no) * FROM certificate_feed)
)
SELECT line_no, numCDA, ValSaldo,
       CASE WHEN rn > 1 THEN 'duplicate' WHEN bal IS NULL THEN 'invalid_balance' ELSE 'negative_balance' END AS reason
FROM lines WHERE rn > 1 OR bal IS NULL OR bal < 0
