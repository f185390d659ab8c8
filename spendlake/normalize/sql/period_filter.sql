-- The expense records dated within the study period, with the model's columns.
SELECT id_registro, arquivo AS source_file, ano, cod_ug, num_empenho, data_empenho, valor_empenhado, cod_uo,
       doc_fornecedor, cod_fonte, cod_programa, cod_acao, cod_obra, num_licitacao, historico
FROM despesas
WHERE data_empenho BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
