-- Pairs of suppliers with bids in at least two of the same tenders.
-- uses: current_bids
WITH entries AS (
    SELECT cod_ug, num_licitacao, doc_fornecedor AS doc, situacao_proposta = 'Vencedora' AS won,
           count(*) OVER (PARTITION BY doc_fornecedor) AS n_bids
    FROM current_bids
)
SELECT a.doc AS doc_a, b.doc AS doc_b, count(*) AS n_shared, count(*) FILTER (WHERE a.won) AS wins_a,
       count(*) FILTER (WHERE b.won) AS wins_b, count(*) / (a.n_bids + b.n_bids - count(*)) AS overlap
FROM entries a JOIN entries b ON a.cod_ug = b.cod_ug AND a.num_licitacao = b.num_licitacao AND a.doc < b.doc
GROUP BY a.doc, b.doc, a.n_bids, b.n_bids
HAVING count(*) >= 2
