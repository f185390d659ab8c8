-- The ten suppliers that received most per municipality and year.
-- uses: current_commitments
SELECT cod_municipio, ano,
       (row_number() OVER (PARTITION BY cod_municipio, ano ORDER BY sum(valor_empenhado) DESC, doc_fornecedor))::INT
           AS position,
       doc_fornecedor, count(*) AS n_empenhos, sum(valor_empenhado) AS total_empenhado
FROM current_commitments
WHERE cod_municipio IS NOT NULL AND doc_fornecedor IS NOT NULL AND valor_empenhado IS NOT NULL
GROUP BY cod_municipio, ano, doc_fornecedor
QUALIFY position <= 10
