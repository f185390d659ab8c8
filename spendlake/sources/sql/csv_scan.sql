-- The readable expense records as text columns.
-- uses: csv_records
SELECT arquivo,
       fields[list_position(header, 'ano')] AS ano,
       fields[list_position(header, 'cod_municipio')] AS cod_municipio,
       fields[list_position(header, 'nome_municipio')] AS nome_municipio,
       fields[list_position(header, 'cod_ug')] AS cod_ug,
       fields[list_position(header, 'nome_ug')] AS nome_ug,
       fields[list_position(header, 'cod_uo')] AS cod_uo,
       fields[list_position(header, 'nome_uo')] AS nome_uo,
       fields[list_position(header, 'num_empenho')] AS num_empenho,
       fields[list_position(header, 'data_empenho')] AS data_empenho,
       fields[list_position(header, 'valor_empenhado')] AS valor_empenhado,
       fields[list_position(header, 'doc_fornecedor')] AS doc_fornecedor,
       fields[list_position(header, 'nome_fornecedor')] AS nome_fornecedor,
       fields[list_position(header, 'cod_fonte')] AS cod_fonte,
       fields[list_position(header, 'nome_fonte')] AS nome_fonte,
       fields[list_position(header, 'cod_programa')] AS cod_programa,
       fields[list_position(header, 'nome_programa')] AS nome_programa,
       fields[list_position(header, 'cod_acao')] AS cod_acao,
       fields[list_position(header, 'nome_acao')] AS nome_acao,
       fields[list_position(header, 'cod_obra')] AS cod_obra,
       fields[list_position(header, 'num_licitacao')] AS num_licitacao,
       fields[list_position(header, 'historico')] AS historico,
       fields[list_position(header, 'subfuncao')] AS subfuncao,
       fields[list_position(header, 'natureza')] AS natureza
FROM csv_records
WHERE categoria = 'despesas' AND problem IS NULL
