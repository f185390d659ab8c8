-- Totals down the budget hierarchy; a node's parent is the sum of its siblings.
-- uses: commitments
SELECT *, CASE WHEN depth > 1 THEN total_empenhado / nullif(sum(total_empenhado) OVER siblings, 0) END::DOUBLE
              AS parent_share
FROM (
    SELECT 5 - bit_count(grouping(cod_ug, cod_uo, cod_programa, cod_acao))::INT AS depth,
           ano, cod_ug, cod_uo, cod_programa, cod_acao,
           count(*) AS n_empenhos, coalesce(sum(valor_empenhado), 0) AS total_empenhado
    FROM commitments
    GROUP BY ano, ROLLUP (cod_ug, cod_uo, cod_programa, cod_acao)
)
WINDOW siblings AS (PARTITION BY [ano::VARCHAR, cod_ug, cod_uo, cod_programa][:depth - 1])
