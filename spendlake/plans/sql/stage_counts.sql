-- The rows that go into and come out of each stage of the CSV load.
-- uses: judged_records, relational_load_restart
WITH staging AS (
    SELECT categoria, count(linha) AS rows_in, count(reason) AS rows_rejected,
           count(*) FILTER (WHERE reason IS NULL AND ano BETWEEN 2023 AND 2025) AS rows_out
    FROM unnest(['despesas', 'licitacoes']) AS c(categoria) LEFT JOIN judged_records USING (categoria)
    GROUP BY categoria
)
SELECT 'staging_' || categoria AS stage, rows_in, rows_out, rows_rejected, 'ok' AS status FROM staging
UNION ALL
SELECT entity, sum(rows_out)::BIGINT, n_rows, 0, 'ok'
FROM relational_load_restart
JOIN staging ON entity IN ('municipio', 'unidade_gestora', 'fornecedor')
             OR (entity = 'licitacao') = (categoria = 'licitacoes')
GROUP BY entity, n_rows
