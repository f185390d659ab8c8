-- For each expense record, the records of its tender received from 365 days before to 30 days after it.
SELECT e.id_registro, e.cod_ug, e.num_licitacao, count(DISTINCT t.id_registro) AS n_matches,
       min(t.recebido_em) AS first_match_at
FROM despesas e
LEFT JOIN licitacoes t
       ON t.cod_ug = e.cod_ug AND t.num_licitacao = e.num_licitacao
      AND epoch_us(t.recebido_em) - epoch_us(e.recebido_em) BETWEEN -365 * 86400000000 AND 30 * 86400000000
WHERE e.cod_ug IS NOT NULL AND e.num_licitacao IS NOT NULL
GROUP BY ALL
