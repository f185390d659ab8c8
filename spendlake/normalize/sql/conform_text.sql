-- Names and descriptions with white space collapsed and trimmed.
SELECT id_registro,
       nullif(trim(regexp_replace(
           COLUMNS(['nome_municipio', 'nome_ug', 'nome_fornecedor', 'historico']), '[ \t\r\n\x{A0}]+', ' ', 'g'
       ), ' '), '') AS '\0'
FROM despesas_texto
