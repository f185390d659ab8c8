-- Each supplier with the greatest values of its last year.
-- uses: union_extracts
SELECT doc_fornecedor, nome_fornecedor, ano AS ultimo_ano
FROM union_extracts
WHERE ano BETWEEN 2023 AND 2025 AND doc_fornecedor IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY doc_fornecedor ORDER BY ano DESC, nome_fornecedor DESC NULLS LAST) = 1
