-- Every record of both categories of CSV files, with its header's names and its own unquoted fields.
WITH layouts(categoria, standard) AS (
    VALUES
        ('despesas', [
            'ano', 'cod_municipio', 'nome_municipio', 'cod_ug', 'nome_ug', 'cod_uo', 'nome_uo', 'num_empenho',
            'data_empenho', 'valor_empenhado', 'doc_fornecedor', 'nome_fornecedor', 'cod_fonte', 'nome_fonte',
            'cod_programa', 'nome_programa', 'cod_acao', 'nome_acao', 'cod_obra', 'num_licitacao', 'historico',
            'subfuncao', 'natureza']),
        ('licitacoes', [
            'ano', 'cod_municipio', 'nome_municipio', 'cod_ug', 'nome_ug', 'num_licitacao', 'data_licitacao',
            'valor_licitacao', 'modalidade', 'objeto', 'doc_fornecedor', 'nome_fornecedor', 'valor_proposta',
            'situacao_proposta'])
),
numbered AS (
    SELECT *, num_linha = min(num_linha) OVER (PARTITION BY categoria, arquivo) AS is_first
    FROM (SELECT 'despesas' AS categoria, * FROM despesas_csv UNION ALL SELECT 'licitacoes', * FROM licitacoes_csv)
),
split AS (
    SELECT *, list_transform(
        regexp_extract_all(
            if(is_first, regexp_replace(linha, '^\x{FEFF}', ''), linha) || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
        lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')) AS fields
    FROM numbered
)
SELECT r.categoria, r.arquivo, r.num_linha, r.linha, r.fields, h.fields AS header, standard,
       CASE WHEN list_sort(h.fields) IS DISTINCT FROM list_sort(standard) THEN 'bad_header'
            WHEN len(r.fields) <> len(standard) THEN 'field_count' END AS problem
FROM split r
JOIN split h ON h.categoria = r.categoria AND h.arquivo = r.arquivo AND h.is_first
JOIN layouts l ON l.categoria = r.categoria
WHERE NOT r.is_first AND NOT regexp_full_match(r.linha, '[ \t]*')
