-- Runs of absent commitment numbers within each unit and year.
SELECT cod_ug, ano, number + 1 AS first_missing, lead(number) OVER ascending - 1 AS last_missing,
       lead(number) OVER ascending - number - 1 AS n_missing
FROM (
    SELECT DISTINCT cod_ug, ano, try_cast(num_empenho AS BIGINT) AS number
    FROM despesas
    WHERE ano BETWEEN 2023 AND 2025 AND cod_ug IS NOT NULL AND regexp_full_match(num_empenho, '[0-9]{1,18}')
)
WINDOW ascending AS (PARTITION BY cod_ug, ano ORDER BY number)
QUALIFY n_missing > 0
