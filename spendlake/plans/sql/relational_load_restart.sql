-- Rows and money per entity after a load whose second attempt writes the two facts.
-- uses: relational_load
SELECT entity, coalesce(sum(l.n_rows), 0)::BIGINT AS n_rows, coalesce(sum(l.n_rows), 0)::BIGINT AS n_keys,
       CASE WHEN entity IN ('licitacao', 'empenho') THEN coalesce(sum(l.total), 0) END AS total,
       CASE WHEN entity IN ('licitacao', 'empenho') THEN 2 ELSE 1 END AS attempt
FROM unnest(['municipio', 'unidade_gestora', 'fornecedor', 'unidade_orcamentaria', 'obra', 'fonte_recurso',
             'programa', 'acao', 'licitacao', 'empenho']) AS e(entity)
LEFT JOIN relational_load l USING (entity)
GROUP BY entity
