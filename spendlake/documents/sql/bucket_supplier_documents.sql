-- Each supplier's commitments in pages of one hundred.
-- uses: commitments
SELECT doc_fornecedor, page, count(*) AS n_empenhos, coalesce(sum(valor_empenhado), 0) AS total_empenhado,
       list(struct_pack(ano, cod_ug, num_empenho, valor_empenhado) ORDER BY ano, cod_ug, num_empenho) AS empenhos
FROM (
    SELECT *, ((row_number() OVER ordered + 99) // 100)::INT AS page
    FROM commitments
    WHERE doc_fornecedor IS NOT NULL
    WINDOW ordered AS (PARTITION BY doc_fornecedor ORDER BY ano, cod_ug, num_empenho)
)
GROUP BY doc_fornecedor, page
