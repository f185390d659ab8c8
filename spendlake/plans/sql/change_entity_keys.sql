-- Each municipality's own actions, with their programme's local and state-wide name and their commitments.
-- uses: managing_units, programmes, commitments
WITH mentions AS (
    SELECT u.cod_municipio, ano, cod_programa, nome_programa, cod_acao, nome_acao
    FROM despesas JOIN managing_units u USING (cod_ug)
    WHERE ano BETWEEN 2023 AND 2025 AND u.cod_municipio IS NOT NULL AND cod_programa IS NOT NULL
),
local_programmes AS (
    FROM mentions
    QUALIFY row_number() OVER (
        PARTITION BY cod_municipio, cod_programa ORDER BY ano DESC, nome_programa DESC NULLS LAST) = 1
),
local_actions AS (
    FROM mentions
    WHERE cod_acao IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cod_municipio, cod_programa, cod_acao ORDER BY ano DESC, nome_acao DESC NULLS LAST) = 1
),
spending AS (
    SELECT cod_municipio, cod_programa, cod_acao, count(*) AS n, sum(valor_empenhado) AS total
    FROM commitments JOIN managing_units USING (cod_ug)
    GROUP BY ALL
)
SELECT cod_municipio, cod_programa, a.cod_acao, a.nome_acao, p.nome_programa,
       old.nome_programa AS previous_nome_programa, coalesce(n, 0) AS n_empenhos, coalesce(total, 0) AS total_empenhado
FROM local_actions a
LEFT JOIN spending USING (cod_municipio, cod_programa, cod_acao)
JOIN local_programmes p USING (cod_municipio, cod_programa)
JOIN programmes old USING (cod_programa)
