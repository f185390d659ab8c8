-- Rows and money per entity and year after loading the CSV files.
-- uses: kept_records, loaded_facts
WITH mentions AS (
    SELECT ano, unnest(map_entries(MAP {
        'municipio': field['cod_municipio'],
        'unidade_gestora': field['cod_ug'],
        'fornecedor': field['doc_fornecedor'],
        'unidade_orcamentaria': field['cod_ug'] || field['cod_uo'],
        'obra': field['cod_ug'] || field['cod_obra'],
        'fonte_recurso': field['cod_fonte'],
        'programa': field['cod_programa'],
        'acao': field['cod_programa'] || field['cod_acao']}), recursive := true)
    FROM kept_records
)
SELECT entity, ano, count(*) AS n_rows, NULL::DECIMAL(38, 2) AS total, 0::BIGINT AS n_unlinked
FROM (SELECT key AS entity, max(ano) AS ano FROM mentions WHERE value IS NOT NULL GROUP BY key, value)
GROUP BY entity, ano
UNION ALL
SELECT entity, ano, count(*), sum(amount), count(num_licitacao) FILTER (WHERE NOT linked)
FROM loaded_facts
GROUP BY entity, ano
