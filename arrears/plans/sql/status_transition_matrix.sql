, later_cda AS (
    SELECT c.numCDA, x.new_id AS idNaturezaDivida, c.codSituacaoCDA,
           CASE WHEN regexp_full_match(c.ValSaldo, '-?[0-9]+(\.[0-9]+)?') THEN try_cast(c.ValSaldo AS DECIMAL(15, 2)) END
               AS ValSaldo
    FROM (SELECT *, row_number() OVER (PARTITION BY numCDA ORDER BY line_no) AS rn FROM later_certificate_feed) c
    LEFT JOIN debt_type_crosswalk x ON c.idNaturezaDivida = x.old_id
    WHERE rn = 1
),
sides AS (
    SELECT coalesce(a.g, 'absent') AS from_group, coalesce(b.g, 'absent') AS to_group
    FROM (SELECT numCDA, coalesce(status_group, 'none') AS g FROM cda LEFT JOIN statuses ON codSituacaoCDA = id_situacao
          WHERE ValSaldo >= 0) a
    FULL JOIN (SELECT numCDA, coalesce(status_group, 'none') AS g FROM later_cda
               LEFT JOIN statuses ON codSituacaoCDA = id_situacao WHERE ValSaldo >= 0) b USING (numCDA)
)
SELECT from_group, to_group, count(*) AS certificates FROM sides GROUP BY 1, 2
