-- How far nine functional dependencies hold among the expense records.
WITH claims AS (
    SELECT unnest(map_entries(MAP {
        'cod_municipio>nome_municipio': [cod_municipio, nome_municipio],
        'cod_ug>cod_municipio': [cod_ug, cod_municipio],
        'cod_uo>nome_uo': [cod_uo, nome_uo],
        'cod_ug+cod_uo>nome_uo': [cod_ug, cod_uo, nome_uo],
        'doc_fornecedor>nome_fornecedor': [doc_fornecedor, nome_fornecedor],
        'cod_programa>nome_programa': [cod_programa, nome_programa],
        'cod_municipio+cod_programa>nome_programa': [cod_municipio, cod_programa, nome_programa],
        'cod_acao>nome_acao': [cod_acao, nome_acao],
        'cod_programa+cod_acao>nome_acao': [cod_programa, cod_acao, nome_acao]}), max_depth := 2)
    FROM (SELECT DISTINCT * FROM despesas UNION ALL BY NAME SELECT NULL AS id_registro)
),
left_values AS (
    SELECT key, sum(n) AS size, max(n) AS majority, count(*) AS n_right
    FROM (SELECT key, value, count(*) AS n FROM claims WHERE list_count(value) = len(value) GROUP BY key, value)
    GROUP BY key, value[:-2]
)
SELECT key AS dependency, coalesce(sum(size), 0)::BIGINT AS n_records, count(size) AS n_groups,
       count(*) FILTER (WHERE n_right > 1) AS n_broken_groups,
       coalesce(sum(size - majority), 0)::BIGINT AS n_deviating
FROM (SELECT DISTINCT key FROM claims) LEFT JOIN left_values USING (key)
GROUP BY key
