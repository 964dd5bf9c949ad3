, outcomes AS (
    SELECT CASE WHEN datCadastramento IS NULL OR regexp_full_match(datCadastramento, '\s*') THEN 'missing'
                WHEN NOT regexp_full_match(datCadastramento, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
                     OR try_cast(replace(datCadastramento, 'T', ' ') AS TIMESTAMP) IS NULL THEN 'invalid'
                WHEN try_cast(replace(datCadastramento, 'T', ' ') AS TIMESTAMP) < TIMESTAMP '1980-01-01' THEN 'floored'
                ELSE 'kept' END AS outcome
    FROM cert_first
), names(outcome) AS (VALUES ('kept'), ('floored'), ('invalid'), ('missing'))
SELECT n.outcome, count(o.outcome) AS certificates FROM names n LEFT JOIN outcomes o USING (outcome) GROUP BY n.outcome
