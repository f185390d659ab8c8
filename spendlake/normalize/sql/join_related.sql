-- Each commitment with the values of its parents.
-- uses: commitments, managing_units, municipalities, budget_units, suppliers, funding_sources
-- uses: actions, programmes, tenders
SELECT c.ano, c.cod_ug, c.num_empenho, c.valor_empenhado, nome_ug, u.cod_municipio, nome_municipio, nome_uo,
       nome_fornecedor, nome_fonte, nome_acao, nome_programa, modalidade, valor_licitacao
FROM commitments c
LEFT JOIN managing_units u ON u.cod_ug = c.cod_ug
LEFT JOIN municipalities m ON m.cod_municipio = u.cod_municipio
LEFT JOIN budget_units b ON b.cod_ug = c.cod_ug AND b.cod_uo = c.cod_uo
LEFT JOIN suppliers s ON s.doc_fornecedor = c.doc_fornecedor
LEFT JOIN funding_sources f ON f.cod_fonte = c.cod_fonte
LEFT JOIN actions a ON a.cod_programa = c.cod_programa AND a.cod_acao = c.cod_acao
LEFT JOIN programmes p ON p.cod_programa = a.cod_programa
LEFT JOIN tenders t ON t.cod_ug = c.cod_ug AND t.num_licitacao = c.num_licitacao
