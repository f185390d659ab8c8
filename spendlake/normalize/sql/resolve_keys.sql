-- The republished commitments, matched with the parents of the first edition.
-- uses: republished_commitments, managing_units, budget_units, suppliers, funding_sources, actions
-- uses: tenders, public_works
SELECT c.ano, c.cod_ug, c.num_empenho, c.valor_empenhado,
       CASE WHEN u.cod_ug IS NULL THEN 'unidade_gestora'
            WHEN b.cod_ug IS NULL THEN 'unidade_orcamentaria'
            WHEN s.doc_fornecedor IS NULL THEN 'fornecedor'
            WHEN f.cod_fonte IS NULL THEN 'fonte_recurso'
            WHEN a.cod_acao IS NULL THEN 'acao' END AS rejected_for,
       t.cod_ug IS NOT NULL AS has_licitacao,
       w.cod_ug IS NOT NULL AS has_obra,
       sha256(format('{}:{}', length(s.doc_fornecedor), s.doc_fornecedor))[:32] AS fornecedor_id,
       sha256(format('{}:{}{}:{}', length(t.cod_ug), t.cod_ug, length(t.num_licitacao), t.num_licitacao))[:32]
           AS licitacao_id
FROM republished_commitments c
LEFT JOIN managing_units u ON u.cod_ug = c.cod_ug
LEFT JOIN budget_units b ON b.cod_ug = c.cod_ug AND b.cod_uo = c.cod_uo
LEFT JOIN suppliers s ON s.doc_fornecedor = c.doc_fornecedor
LEFT JOIN funding_sources f ON f.cod_fonte = c.cod_fonte
LEFT JOIN actions a ON a.cod_programa = c.cod_programa AND a.cod_acao = c.cod_acao
LEFT JOIN tenders t ON t.cod_ug = c.cod_ug AND t.num_licitacao = c.num_licitacao
LEFT JOIN public_works w ON w.cod_ug = c.cod_ug AND w.cod_obra = c.cod_obra
