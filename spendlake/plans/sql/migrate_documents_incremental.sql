-- Each tender's commitments after the republication; revision 2 if they changed.
-- uses: nest_children, updated_commitments
WITH nested AS (
    SELECT cod_ug, num_licitacao, count(*) AS n, sum(valor_empenhado) AS total,
           list(struct_pack(ano, num_empenho, valor_empenhado) ORDER BY ano, num_empenho) AS updated
    FROM updated_commitments
    GROUP BY cod_ug, num_licitacao
)
SELECT cod_ug, num_licitacao, coalesce(n, 0) AS n_empenhos, coalesce(total, 0) AS total_empenhado,
       if(coalesce(updated, []) IS DISTINCT FROM empenhos, 2, 1) AS revision
FROM nest_children LEFT JOIN nested USING (cod_ug, num_licitacao)
