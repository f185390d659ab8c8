-- Each managing unit with the greatest values of its last year.
-- uses: union_extracts
SELECT cod_ug, nome_ug, cod_municipio, ano AS ultimo_ano
FROM union_extracts
WHERE ano BETWEEN 2023 AND 2025 AND cod_ug IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cod_ug ORDER BY ano DESC, nome_ug DESC NULLS LAST, cod_municipio DESC NULLS LAST) = 1
