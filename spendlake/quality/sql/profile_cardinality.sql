-- The shape of each relationship. A child's key is null if any of its parts is.
-- uses: municipalities, managing_units, suppliers, budget_units, public_works, funding_sources
-- uses: programmes, actions, tenders, commitments
WITH child_rows(child, parent, key) AS (
    SELECT 'unidade_gestora', 'municipio', [cod_municipio] FROM managing_units
    UNION ALL SELECT 'unidade_orcamentaria', 'unidade_gestora', [cod_ug] FROM budget_units
    UNION ALL SELECT 'obra', 'unidade_gestora', [cod_ug] FROM public_works
    UNION ALL SELECT 'acao', 'programa', [cod_programa] FROM actions
    UNION ALL SELECT 'licitacao', 'unidade_gestora', [cod_ug] FROM tenders
    UNION ALL SELECT 'empenho', 'unidade_gestora', [cod_ug] FROM commitments
    UNION ALL SELECT 'empenho', 'unidade_orcamentaria', [cod_ug, cod_uo] FROM commitments
    UNION ALL SELECT 'empenho', 'fornecedor', [doc_fornecedor] FROM commitments
    UNION ALL SELECT 'empenho', 'fonte_recurso', [cod_fonte] FROM commitments
    UNION ALL SELECT 'empenho', 'acao', [cod_programa, cod_acao] FROM commitments
    UNION ALL SELECT 'empenho', 'licitacao', [cod_ug, num_licitacao] FROM commitments
    UNION ALL SELECT 'empenho', 'obra', [cod_ug, cod_obra] FROM commitments
    UNION ALL SELECT 'despesas', 'licitacoes', [cod_ug, num_licitacao] FROM despesas
),
parent_rows(parent, key) AS (
    SELECT 'municipio', [cod_municipio] FROM municipalities
    UNION ALL SELECT 'unidade_gestora', [cod_ug] FROM managing_units
    UNION ALL SELECT 'unidade_orcamentaria', [cod_ug, cod_uo] FROM budget_units
    UNION ALL SELECT 'fornecedor', [doc_fornecedor] FROM suppliers
    UNION ALL SELECT 'fonte_recurso', [cod_fonte] FROM funding_sources
    UNION ALL SELECT 'programa', [cod_programa] FROM programmes
    UNION ALL SELECT 'acao', [cod_programa, cod_acao] FROM actions
    UNION ALL SELECT 'licitacao', [cod_ug, num_licitacao] FROM tenders
    UNION ALL SELECT 'obra', [cod_ug, cod_obra] FROM public_works
    UNION ALL SELECT 'licitacoes', [cod_ug, num_licitacao] FROM licitacoes
),
links(child, parent) AS (
    VALUES ('unidade_gestora', 'municipio'), ('acao', 'programa'), ('despesas', 'licitacoes')
    UNION ALL SELECT unnest(['unidade_orcamentaria', 'obra', 'licitacao', 'empenho']), 'unidade_gestora'
    UNION ALL
    SELECT 'empenho', unnest(['unidade_orcamentaria', 'fornecedor', 'fonte_recurso', 'acao', 'licitacao', 'obra'])
),
children AS (
    SELECT child, parent, if(list_count(c.key) = len(c.key), c.key, NULL) AS key, count(*) AS n
    FROM child_rows c
    GROUP BY ALL
),
parents AS (SELECT parent, key, count(*) AS n FROM parent_rows GROUP BY ALL)
SELECT child, parent, n_children, n_parents, n_null_keys, n_orphans, n_parents - n_matched AS n_childless,
       min_fanout, max_fanout,
       CASE WHEN max_fanout > 1 AND max_parents > 1 THEN 'N:M' WHEN max_fanout > 1 THEN 'N:1'
            WHEN max_parents > 1 THEN '1:N' ELSE '1:1' END AS shape
FROM (
    SELECT l.child, l.parent, coalesce(sum(c.n), 0)::BIGINT AS n_children,
           (SELECT count(*) FROM parent_rows r WHERE r.parent = l.parent) AS n_parents,
           coalesce(sum(c.n) FILTER (WHERE c.key IS NULL), 0)::BIGINT AS n_null_keys,
           coalesce(sum(c.n) FILTER (WHERE c.key IS NOT NULL AND p.n IS NULL), 0)::BIGINT AS n_orphans,
           coalesce(sum(p.n), 0)::BIGINT AS n_matched, max(p.n) AS max_parents,
           min(c.n) FILTER (WHERE p.n > 0) AS min_fanout, max(c.n) FILTER (WHERE p.n > 0) AS max_fanout
    FROM links l
    LEFT JOIN children c ON c.child = l.child AND c.parent = l.parent
    LEFT JOIN parents p ON p.parent = c.parent AND p.key = c.key
    GROUP BY l.child, l.parent
)
