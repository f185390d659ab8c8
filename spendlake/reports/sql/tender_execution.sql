-- Each tender's value against its commitments.
-- uses: commitments, tenders
SELECT cod_ug, num_licitacao, valor_licitacao, count(num_empenho) AS n_empenhos,
       coalesce(sum(valor_empenhado), 0) AS total_empenhado, valor_licitacao - total_empenhado AS balance,
       count(*) FILTER (WHERE data_empenho < data_licitacao) AS n_early,
       min(data_empenho) FILTER (WHERE coalesce(so_far, 0) > valor_licitacao) AS exceeded_on
FROM tenders
LEFT JOIN (
    SELECT *, sum(valor_empenhado) OVER (PARTITION BY cod_ug, num_licitacao ORDER BY data_empenho NULLS LAST) AS so_far
    FROM commitments
) USING (cod_ug, num_licitacao)
GROUP BY cod_ug, num_licitacao, valor_licitacao
