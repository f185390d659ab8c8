-- Each municipality with the greatest values of its last year.
-- uses: union_extracts
SELECT cod_municipio, nome_municipio, ano AS ultimo_ano
FROM union_extracts
WHERE ano BETWEEN 2023 AND 2025 AND cod_municipio IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cod_municipio ORDER BY ano DESC, nome_municipio DESC NULLS LAST) = 1
