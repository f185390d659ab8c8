-- Each action with the greatest values of its last year.
SELECT cod_programa, cod_acao, nome_acao, ano AS ultimo_ano
FROM despesas
WHERE ano BETWEEN 2023 AND 2025 AND cod_programa IS NOT NULL AND cod_acao IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cod_programa, cod_acao ORDER BY ano DESC, nome_acao DESC NULLS LAST) = 1
