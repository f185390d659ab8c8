-- Each budget unit with the greatest values of its last year.
SELECT cod_ug, cod_uo, nome_uo, ano AS ultimo_ano
FROM despesas
WHERE ano BETWEEN 2023 AND 2025 AND cod_ug IS NOT NULL AND cod_uo IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cod_ug, cod_uo ORDER BY ano DESC, nome_uo DESC NULLS LAST) = 1
