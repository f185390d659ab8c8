-- Each supplier's bids, wins and commitments.
-- uses: current_commitments, current_bids
SELECT doc_fornecedor, count(*) FILTER (WHERE is_bid) AS n_bids,
       count(*) FILTER (WHERE situacao_proposta = 'Vencedora') AS n_wins, n_wins / nullif(n_bids, 0) AS win_rate,
       count(*) FILTER (WHERE NOT is_bid) AS n_empenhos,
       count(DISTINCT cod_municipio) FILTER (WHERE NOT is_bid) AS n_municipios,
       coalesce(sum(valor_empenhado), 0) AS total_empenhado,
       coalesce(sum(valor_empenhado) FILTER (WHERE num_licitacao IS NULL), 0) AS total_without_tender
FROM (SELECT *, true AS is_bid FROM current_bids UNION ALL BY NAME SELECT *, false AS is_bid FROM current_commitments)
WHERE doc_fornecedor IS NOT NULL
GROUP BY doc_fornecedor
