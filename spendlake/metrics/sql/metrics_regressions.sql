-- Each successful attempt against the median throughput of the ten before it.
-- uses: logged_attempts
SELECT *, coalesce(rows_per_second < baseline / 2, false) AS regressed
FROM (
    SELECT run_id, stage, started_at, rows_in / seconds AS rows_per_second,
           CASE WHEN count(*) OVER recent >= 3 THEN median(rows_in / seconds) OVER recent END AS baseline
    FROM logged_attempts
    WHERE status = 'ok' AND rows_in > 0 AND seconds > 0
    WINDOW recent AS (PARTITION BY stage ORDER BY started_at, run_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
)
