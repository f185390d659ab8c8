-- Days on which thirty days of small untendered purchases exceed 50,000.00.
-- uses: commitments
SELECT DISTINCT cod_ug, doc_fornecedor, data_empenho AS window_end, count(*) OVER recent AS n_empenhos,
       sum(valor_empenhado) OVER recent AS total_empenhado
FROM commitments
WHERE num_licitacao IS NULL AND doc_fornecedor IS NOT NULL AND data_empenho IS NOT NULL
  AND valor_empenhado > 0 AND valor_empenhado <= 50000
WINDOW recent AS (PARTITION BY cod_ug, doc_fornecedor ORDER BY data_empenho RANGE INTERVAL 29 DAYS PRECEDING)
QUALIFY total_empenhado > 50000
