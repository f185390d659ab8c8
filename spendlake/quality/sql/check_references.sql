-- Commitments whose tender is not in the study period.
-- uses: commitments, tenders
SELECT ano, cod_ug, num_empenho, num_licitacao, valor_empenhado,
       CASE WHEN EXISTS (FROM licitacoes l WHERE l.cod_ug = c.cod_ug AND l.num_licitacao = c.num_licitacao)
            THEN 'outside_period' ELSE 'unknown' END AS cause
FROM commitments c ANTI JOIN tenders USING (cod_ug, num_licitacao)
WHERE num_licitacao IS NOT NULL
