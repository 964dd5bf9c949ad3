, later_cda AS (
    SELECT c.numCDA, x.new_id AS idNaturezaDivida, c.codSituacaoCDA,
           CASE WHEN regexp_full_match(c.ValSaldo, '-?[0-9]+(\.[0-9]+)?') THEN try_cast(c.ValSaldo AS DECIMAL(15, 2)) END
               AS ValSaldo
    FROM (SELECT *, row_number() OVER (PARTITION BY numCDA ORDER BY line_no) AS rn FROM later_certificate_feed) c
    LEFT JOIN debt_type_crosswalk x ON c.idNaturezaDivida = x.old_id
    WHERE rn = 1
),
sides AS (
    SELECT idNaturezaDivida AS id_natureza, a.ValSaldo AS x, b.ValSaldo AS y
    FROM (FROM cda WHERE ValSaldo >= 0) a
    FULL JOIN (FROM later_cda WHERE ValSaldo >= 0) b USING (numCDA, idNaturezaDivida)
)
SELECT id_natureza, descricao_natureza, coalesce(sum(x), 0) AS opening,
       coalesce(sum(x) FILTER (y IS NULL), 0) AS removed, coalesce(sum(y) FILTER (x IS NULL), 0) AS added,
       coalesce(sum(y - x) FILTER (y > x), 0) AS increased, coalesce(sum(x - y) FILTER (y < x), 0) AS decreased,
       coalesce(sum(y), 0) AS closing
FROM sides JOIN dim_naturezas USING (id_natureza) GROUP BY 1, 2
