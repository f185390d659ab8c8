-- The commitment entity.
-- uses: current_commitments
SELECT ano, cod_ug, num_empenho, data_empenho, valor_empenhado, cod_uo, doc_fornecedor, cod_fonte,
       cod_programa, cod_acao, cod_obra, num_licitacao, historico
FROM current_commitments
