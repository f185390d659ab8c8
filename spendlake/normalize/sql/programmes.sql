-- Each programme with the greatest values of its last year.
SELECT cod_programa, nome_programa, ano AS ultimo_ano
FROM despesas
WHERE ano BETWEEN 2023 AND 2025 AND cod_programa IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cod_programa ORDER BY ano DESC, nome_programa DESC NULLS LAST) = 1
