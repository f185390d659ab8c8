-- Each attempt in the load log once, with unusable durations as null.
SELECT DISTINCT * REPLACE (CASE WHEN isfinite(seconds) AND seconds >= 0 THEN seconds END AS seconds)
FROM metricas_etl
