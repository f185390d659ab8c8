-- The last-numbered record of each commitment of the study period.
SELECT *
FROM despesas
WHERE ano BETWEEN 2023 AND 2025 AND cod_ug IS NOT NULL AND num_empenho IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ano, cod_ug, num_empenho ORDER BY id_registro DESC) = 1
