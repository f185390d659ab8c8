-- Both extracts, aligned by column name.
SELECT 'despesas' AS categoria, * FROM despesas
UNION ALL BY NAME
SELECT 'licitacoes' AS categoria, * FROM licitacoes
