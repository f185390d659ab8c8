-- Each tender's bidders and its two lowest valid offers.
-- uses: tenders, current_bids
SELECT cod_ug, num_licitacao, modalidade, count(doc_fornecedor) AS n_bidders, count(*) FILTER (WHERE won) AS n_winners,
       min(offer) AS lowest_offer, list(offer ORDER BY offer NULLS LAST)[2] AS second_offer,
       min(offer) FILTER (WHERE won) > min(offer) AS lowest_lost
FROM tenders
LEFT JOIN (
    SELECT cod_ug, num_licitacao, doc_fornecedor, situacao_proposta = 'Vencedora' AS won,
           CASE WHEN valor_proposta > 0 AND situacao_proposta IS DISTINCT FROM 'Desclassificada'
                THEN valor_proposta END AS offer
    FROM current_bids
) USING (cod_ug, num_licitacao)
GROUP BY cod_ug, num_licitacao, modalidade
