-- Every CSV record with its first failing rule, if any, and a map of its converted fields.
-- uses: csv_records
WITH widths(name, width) AS (
    VALUES ('cod_municipio', 3), ('cod_ug', 6), ('cod_uo', 5), ('num_empenho', 7), ('doc_fornecedor', 14),
           ('cod_fonte', 3), ('cod_programa', 4), ('cod_acao', 4), ('cod_obra', 8)
),
cells AS (
    SELECT categoria, arquivo, num_linha, standard, unnest(header) AS name,
           nullif(trim(regexp_replace(unnest(fields), '[ \t\r\n\x{A0}]+', ' ', 'g'), ' '), '') AS text
    FROM csv_records
    WHERE problem IS NULL
),
converted AS (
    SELECT *, regexp_replace(text, '[-./ ]', '', 'g') AS digits,
           CASE
               WHEN width IS NOT NULL THEN
                   if(regexp_full_match(digits, '\d+') AND length(digits) <= width, lpad(digits, width, '0'), NULL)
               WHEN name = 'ano' THEN if(regexp_full_match(text, '\d{4}'), text, NULL)
               WHEN name LIKE 'data%' THEN
                   if(regexp_full_match(text, '\d{1,2}/\d{1,2}/(19|20)\d\d|(19|20)\d\d-\d\d-\d\d'),
                      try_strptime(text, ['%d/%m/%Y', '%Y-%m-%d'])::DATE::VARCHAR, NULL)
               WHEN name LIKE 'valor%' THEN
                   if(regexp_full_match(text, '-?(\d+|\d{1,3}(\.\d{3})+)(,\d{1,2})?'),
                      try_cast(replace(replace(text, '.', ''), ',', '.') AS DECIMAL(18, 2))::VARCHAR, NULL)
               ELSE text
           END AS value,
           name IN ('ano', 'cod_municipio', 'cod_ug') OR list_contains(if(categoria = 'despesas',
               ['cod_uo', 'num_empenho', 'data_empenho', 'valor_empenhado', 'doc_fornecedor', 'cod_fonte',
                'cod_programa', 'cod_acao'],
               ['num_licitacao', 'data_licitacao', 'valor_licitacao']), name) AS mandatory
    FROM cells LEFT JOIN widths USING (name)
),
gathered AS (
    SELECT categoria, arquivo, num_linha, map_from_entries(list((name, value))) AS field,
           arg_min(if(text IS NULL, 'missing:', 'invalid:') || name, list_position(standard, name))
               FILTER (WHERE mandatory AND value IS NULL) AS failure
    FROM converted
    GROUP BY ALL
)
SELECT categoria, arquivo, linha, problem, coalesce(problem, failure) AS reason, field, field['ano']::INT AS ano,
       coalesce(field['valor_empenhado'], field['valor_licitacao'])::DECIMAL(18, 2) AS amount
FROM csv_records LEFT JOIN gathered USING (categoria, arquivo, num_linha)
