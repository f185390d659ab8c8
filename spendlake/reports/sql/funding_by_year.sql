-- Each municipality's funding sources with the three years side by side.
-- uses: current_commitments
SELECT * EXCLUDE (overall, municipal),
       CASE WHEN total_2023 > 0 THEN total_2025 / total_2023 END::DOUBLE AS growth,
       CASE WHEN municipal > 0 THEN overall / municipal END::DOUBLE AS source_share
FROM (
    SELECT cod_municipio, cod_fonte,
           coalesce(sum(valor_empenhado) FILTER (WHERE ano = 2023), 0) AS total_2023,
           coalesce(sum(valor_empenhado) FILTER (WHERE ano = 2024), 0) AS total_2024,
           coalesce(sum(valor_empenhado) FILTER (WHERE ano = 2025), 0) AS total_2025,
           coalesce(sum(valor_empenhado), 0) AS overall,
           sum(sum(valor_empenhado)) OVER (PARTITION BY cod_municipio) AS municipal
    FROM current_commitments
    GROUP BY cod_municipio, cod_fonte
)
