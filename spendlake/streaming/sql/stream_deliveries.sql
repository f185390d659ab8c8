-- Each unit's runs of expense records with at most 30 minutes between one and the next.
WITH breaks AS (
    SELECT *, epoch_us(recebido_em) - lag(epoch_us(recebido_em)) OVER (PARTITION BY cod_ug ORDER BY recebido_em)
              > 1800000000 AS starts_anew
    FROM (SELECT DISTINCT id_registro, cod_ug, recebido_em, data_empenho FROM despesas WHERE cod_ug IS NOT NULL)
)
SELECT cod_ug, min(recebido_em) AS first_at, max(recebido_em) AS last_at, count(*) AS n_records,
       count(*) FILTER (WHERE make_timestamp(epoch_us(recebido_em))::DATE - data_empenho > 60) AS n_late
FROM (
    SELECT *, count(*) FILTER (WHERE starts_anew) OVER (PARTITION BY cod_ug ORDER BY recebido_em) AS delivery
    FROM breaks
)
GROUP BY cod_ug, delivery
