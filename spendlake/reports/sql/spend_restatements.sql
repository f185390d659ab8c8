-- Each unit's yearly total when the year was closed, and now.
-- uses: commitments
WITH closing AS (
    SELECT ano, cod_ug, num_empenho, id_registro, valor_empenhado AS at_close
    FROM despesas
    WHERE CASE WHEN ano BETWEEN 2023 AND 2025 THEN epoch_us(recebido_em) < epoch_us(make_date(ano + 1, 2, 1)) END
    QUALIFY row_number() OVER (PARTITION BY ano, cod_ug, num_empenho ORDER BY id_registro DESC) = 1
)
SELECT cod_ug, ano, coalesce(sum(at_close), 0) AS total_at_close, coalesce(sum(valor_empenhado), 0) AS total_now,
       count(*) - count(id_registro) AS n_late,
       count(id_registro) FILTER (WHERE at_close IS DISTINCT FROM valor_empenhado) AS n_revised
FROM commitments LEFT JOIN closing USING (ano, cod_ug, num_empenho)
GROUP BY cod_ug, ano
