-- The public works, with the last year in which each was named.
SELECT cod_ug, cod_obra, max(ano) AS ultimo_ano
FROM despesas
WHERE ano BETWEEN 2023 AND 2025 AND cod_ug IS NOT NULL AND cod_obra IS NOT NULL
GROUP BY ALL
