-- The current commitments per municipality and month.
-- uses: current_commitments
SELECT cod_municipio, date_trunc('month', data_empenho)::DATE AS month_start, count(*) AS n_empenhos,
       coalesce(sum(valor_empenhado), 0) AS total_empenhado
FROM current_commitments
GROUP BY ALL
