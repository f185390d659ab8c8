-- Spending per municipality and year, by how the payee relates to the tender named.
-- uses: current_commitments, tenders, current_bids
SELECT c.cod_municipio, c.ano,
       CASE WHEN c.num_licitacao IS NULL THEN 'no_tender'
            WHEN t.cod_ug IS NULL THEN 'unknown_tender'
            WHEN b.cod_ug IS NULL THEN 'not_bidder'
            WHEN b.situacao_proposta = 'Vencedora' THEN 'winner'
            ELSE 'other_bidder' END AS link,
       count(*) AS n_empenhos, coalesce(sum(valor_empenhado), 0) AS total_empenhado
FROM current_commitments c
LEFT JOIN tenders t ON t.cod_ug = c.cod_ug AND t.num_licitacao = c.num_licitacao
LEFT JOIN current_bids b
       ON b.cod_ug = c.cod_ug AND b.num_licitacao = c.num_licitacao AND b.doc_fornecedor = c.doc_fornecedor
GROUP BY ALL
