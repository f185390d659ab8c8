-- Commitments at most a week after one of the same unit, supplier and amount.
-- uses: commitments
SELECT ano, cod_ug, num_empenho, doc_fornecedor, valor_empenhado, lag(ano) OVER alike AS previous_ano,
       lag(num_empenho) OVER alike AS previous_empenho, (data_empenho - lag(data_empenho) OVER alike)::INT AS days_apart
FROM commitments
WHERE doc_fornecedor IS NOT NULL AND data_empenho IS NOT NULL AND valor_empenhado > 0
WINDOW alike AS (PARTITION BY cod_ug, doc_fornecedor, valor_empenhado ORDER BY data_empenho, ano, num_empenho)
QUALIFY days_apart <= 7
