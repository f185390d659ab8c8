-- Tenders with their commitments as a sorted array.
-- uses: commitments, tenders
SELECT cod_ug, num_licitacao, valor_licitacao, coalesce(nested, []) AS empenhos
FROM tenders
LEFT JOIN (
    SELECT cod_ug, num_licitacao,
           list(struct_pack(ano, num_empenho, valor_empenhado) ORDER BY ano, num_empenho) AS nested
    FROM commitments
    GROUP BY cod_ug, num_licitacao
) USING (cod_ug, num_licitacao)
