-- The commitments that cover a selection point: 250,000.00 and every further 500,000.00 within a year.
-- uses: commitments
SELECT *, (((running_total * 100)::HUGEINT + 25000000) // 50000000
           - (((running_total - valor_empenhado) * 100)::HUGEINT + 25000000) // 50000000)::BIGINT AS n_hits
FROM (
    SELECT ano, cod_ug, num_empenho, valor_empenhado,
           sum(valor_empenhado) OVER (PARTITION BY ano ORDER BY cod_ug, num_empenho) AS running_total
    FROM commitments
    WHERE valor_empenhado > 0
)
WHERE n_hits > 0
