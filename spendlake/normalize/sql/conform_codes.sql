-- Codes without punctuation, padded to their widths.
SELECT id_registro,
       CASE WHEN cod_municipio SIMILAR TO '[0-9]{1,3}' THEN lpad(cod_municipio, 3, '0') END AS cod_municipio,
       CASE WHEN cod_ug SIMILAR TO '[0-9]{1,6}' THEN lpad(cod_ug, 6, '0') END AS cod_ug,
       CASE WHEN cod_uo SIMILAR TO '[0-9]{1,5}' THEN lpad(cod_uo, 5, '0') END AS cod_uo,
       CASE WHEN num_empenho SIMILAR TO '[0-9]{1,7}' THEN lpad(num_empenho, 7, '0') END AS num_empenho,
       CASE WHEN doc_fornecedor SIMILAR TO '[0-9]{1,14}' THEN lpad(doc_fornecedor, 14, '0') END AS doc_fornecedor,
       CASE WHEN cod_fonte SIMILAR TO '[0-9]{1,3}' THEN lpad(cod_fonte, 3, '0') END AS cod_fonte,
       CASE WHEN cod_programa SIMILAR TO '[0-9]{1,4}' THEN lpad(cod_programa, 4, '0') END AS cod_programa,
       CASE WHEN cod_acao SIMILAR TO '[0-9]{1,4}' THEN lpad(cod_acao, 4, '0') END AS cod_acao,
       CASE WHEN cod_obra SIMILAR TO '[0-9]{1,8}' THEN lpad(cod_obra, 8, '0') END AS cod_obra
FROM (
    SELECT id_registro, regexp_replace(COLUMNS(* EXCLUDE (id_registro)), '[-./ \t\r\n\x{A0}]', '', 'g')
    FROM despesas_texto
)
