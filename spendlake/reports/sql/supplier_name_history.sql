-- Each supplier's folded names, as runs of observed months.
WITH counted AS (
    SELECT doc_fornecedor, date_trunc('month', data_empenho)::DATE AS month_start,
           trim(regexp_replace(upper(strip_accents(nome_fornecedor)), '[^A-Z0-9]+', ' ', 'g')) AS nome,
           count(DISTINCT id_registro) AS n
    FROM despesas
    WHERE year(data_empenho) BETWEEN 2023 AND 2025 AND doc_fornecedor IS NOT NULL AND nome <> ''
    GROUP BY ALL
),
monthly AS (
    SELECT doc_fornecedor, month_start, first(nome ORDER BY n DESC, nome) AS nome
    FROM counted
    GROUP BY doc_fornecedor, month_start
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY doc_fornecedor ORDER BY month_start)
              - row_number() OVER (PARTITION BY doc_fornecedor, nome ORDER BY month_start) AS run
    FROM monthly
)
SELECT doc_fornecedor, min(month_start) AS valid_from,
       lead(min(month_start)) OVER (PARTITION BY doc_fornecedor ORDER BY min(month_start)) AS valid_to,
       nome, count(*) AS n_months
FROM runs
GROUP BY doc_fornecedor, nome, run
