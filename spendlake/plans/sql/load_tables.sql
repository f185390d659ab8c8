-- Rows and money per entity and year after loading both editions of the expenses.
-- uses: updated_commitments
WITH mentions AS (
    SELECT ano, unnest(map_entries(MAP {
        'municipio': [cod_municipio],
        'unidade_gestora': [cod_ug],
        'fornecedor': [doc_fornecedor],
        'unidade_orcamentaria': [cod_ug, cod_uo],
        'obra': [cod_ug, cod_obra],
        'fonte_recurso': [cod_fonte],
        'programa': [cod_programa],
        'acao': [cod_programa, cod_acao]}), max_depth := 2)
    FROM (SELECT * FROM despesas UNION ALL SELECT * FROM despesas_republicadas)
    WHERE ano BETWEEN 2023 AND 2025
)
SELECT entity, ano, count(*) AS n_rows, NULL::DECIMAL(38, 2) AS total
FROM (SELECT key AS entity, max(ano) AS ano FROM mentions WHERE list_count(value) = len(value) GROUP BY key, value)
GROUP BY entity, ano
UNION ALL
SELECT 'empenho', ano, count(*), coalesce(sum(valor_empenhado), 0) FROM updated_commitments GROUP BY ano
