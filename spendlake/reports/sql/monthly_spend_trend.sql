-- Each managing unit's 36 months with running and year-on-year figures.
-- uses: commitments
WITH sums AS (
    SELECT cod_ug, date_trunc('month', data_empenho)::DATE AS month_start, sum(valor_empenhado) AS amount
    FROM commitments
    WHERE year(data_empenho) BETWEEN 2023 AND 2025
    GROUP BY ALL
),
months AS (
    SELECT cod_ug, unnest(generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM (SELECT DISTINCT cod_ug FROM sums)
),
series AS (
    SELECT cod_ug, month_start, coalesce(amount, 0) AS total FROM months LEFT JOIN sums USING (cod_ug, month_start)
)
SELECT *, sum(total) OVER (PARTITION BY cod_ug, year(month_start) ORDER BY month_start) AS year_to_date,
       CASE WHEN month_start >= DATE '2023-12-01'
            THEN sum(total) OVER (PARTITION BY cod_ug ORDER BY month_start ROWS 11 PRECEDING) END AS trailing_12,
       total - lag(total, 12) OVER (PARTITION BY cod_ug ORDER BY month_start) AS yearly_change
FROM series
