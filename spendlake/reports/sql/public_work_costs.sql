-- The cost, dates, tenders and main contractor of each public work.
-- uses: commitments
SELECT cod_ug, cod_obra, count(*) AS n_empenhos, coalesce(sum(valor_empenhado), 0) AS total_empenhado,
       count(DISTINCT doc_fornecedor) AS n_fornecedores, count(DISTINCT num_licitacao) AS n_licitacoes,
       min(data_empenho) AS first_date, max(data_empenho) AS last_date,
       first(doc_fornecedor ORDER BY received DESC, doc_fornecedor) FILTER (WHERE doc_fornecedor IS NOT NULL)
           AS main_fornecedor
FROM (
    SELECT *, coalesce(sum(valor_empenhado) OVER (PARTITION BY cod_ug, cod_obra, doc_fornecedor), 0) AS received
    FROM commitments
    WHERE cod_obra IS NOT NULL
)
GROUP BY cod_ug, cod_obra
