-- Each commitment with the values of its tender.
-- uses: commitments, tenders
SELECT c.ano, c.cod_ug, num_empenho, valor_empenhado, c.num_licitacao, data_licitacao, modalidade, valor_licitacao
FROM commitments c
LEFT JOIN tenders t ON t.cod_ug = c.cod_ug AND t.num_licitacao = c.num_licitacao
