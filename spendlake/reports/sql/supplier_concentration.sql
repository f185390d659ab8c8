-- How each unit's positive yearly spending is shared among suppliers.
-- uses: commitments
WITH amounts AS (
    SELECT cod_ug, ano, sum(valor_empenhado) AS amount
    FROM commitments
    WHERE doc_fornecedor IS NOT NULL AND valor_empenhado > 0
    GROUP BY cod_ug, ano, doc_fornecedor
),
ranked AS (
    SELECT *, sum(amount) OVER (PARTITION BY cod_ug, ano) AS whole,
           sum(amount) OVER largest_first AS running, count(*) OVER largest_first AS place
    FROM amounts
    WINDOW largest_first AS (PARTITION BY cod_ug, ano ORDER BY amount DESC ROWS UNBOUNDED PRECEDING)
)
SELECT cod_ug, ano, count(*) AS n_fornecedores, sum(amount) AS total_empenhado,
       max(amount::DOUBLE / whole) AS top_share, sum((amount::DOUBLE / whole) ** 2) AS hhi,
       min(place) FILTER (WHERE running * 5 >= whole * 4) AS n_for_80
FROM ranked
GROUP BY cod_ug, ano
