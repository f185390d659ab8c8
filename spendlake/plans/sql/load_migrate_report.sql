-- Each unit's yearly commitments from the CSV files, in all and under a loaded tender.
-- uses: loaded_facts
SELECT cod_ug, ano, count(*) AS n_empenhos, sum(amount) AS total_tables, sum(amount) AS total_documents,
       coalesce(sum(amount) FILTER (WHERE linked), 0) AS total_nested
FROM loaded_facts
WHERE entity = 'empenho'
GROUP BY cod_ug, ano
