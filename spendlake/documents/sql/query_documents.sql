-- Spending under known tenders per managing unit and year.
-- uses: commitments, tenders
SELECT cod_ug, ano, count(*) AS n_licitacoes, sum(n)::BIGINT AS n_empenhos, sum(amount) AS total_empenhado,
       first(num_licitacao ORDER BY amount DESC, num_licitacao) AS top_licitacao
FROM (
    SELECT cod_ug, ano, num_licitacao, count(*) AS n, coalesce(sum(valor_empenhado), 0) AS amount
    FROM commitments SEMI JOIN tenders USING (cod_ug, num_licitacao)
    GROUP BY cod_ug, ano, num_licitacao
)
GROUP BY cod_ug, ano
