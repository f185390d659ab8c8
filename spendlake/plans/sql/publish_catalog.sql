-- Rows, years, money and tender links of each entity, before and after a year of commitments is replaced.
-- uses: municipalities, managing_units, suppliers, budget_units, public_works, funding_sources
-- uses: programmes, actions, tenders, updated_commitments
WITH unchanged AS (
    SELECT 'licitacao' AS entity, count(*) AS n_rows, list(DISTINCT ano) AS years,
           coalesce(sum(valor_licitacao), 0) AS total
    FROM tenders
    UNION ALL SELECT 'municipio', count(*), NULL, NULL FROM municipalities
    UNION ALL SELECT 'unidade_gestora', count(*), NULL, NULL FROM managing_units
    UNION ALL SELECT 'fornecedor', count(*), NULL, NULL FROM suppliers
    UNION ALL SELECT 'unidade_orcamentaria', count(*), NULL, NULL FROM budget_units
    UNION ALL SELECT 'obra', count(*), NULL, NULL FROM public_works
    UNION ALL SELECT 'fonte_recurso', count(*), NULL, NULL FROM funding_sources
    UNION ALL SELECT 'programa', count(*), NULL, NULL FROM programmes
    UNION ALL SELECT 'acao', count(*), NULL, NULL FROM actions
)
SELECT moment, entity, n_rows, n_rows AS catalog_rows, coalesce(list_sort(years), []) AS years, total, n_linked
FROM (
    SELECT unnest(['before', 'after']) AS moment, *, 0::BIGINT AS n_linked FROM unchanged
    UNION ALL
    SELECT 'before', 'empenho', count(*), list(DISTINCT c.ano), coalesce(sum(valor_empenhado), 0), count(t.ano)
    FROM current_commitments c LEFT JOIN tenders t USING (cod_ug, num_licitacao)
    UNION ALL
    SELECT 'after', 'empenho', count(*), list(DISTINCT c.ano), coalesce(sum(valor_empenhado), 0), count(t.ano)
    FROM updated_commitments c LEFT JOIN tenders t USING (cod_ug, num_licitacao)
)
