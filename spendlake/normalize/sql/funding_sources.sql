-- Each funding source with the greatest values of its last year.
SELECT cod_fonte, nome_fonte, ano AS ultimo_ano
FROM despesas
WHERE ano BETWEEN 2023 AND 2025 AND cod_fonte IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cod_fonte ORDER BY ano DESC, nome_fonte DESC NULLS LAST) = 1
