-- Throughput, share of run time and slowest-first rank of each attempt.
-- uses: logged_attempts
SELECT run_id, stage, started_at, status, seconds, rows_in / nullif(seconds, 0) AS rows_per_second,
       seconds / nullif(sum(seconds) OVER (PARTITION BY run_id), 0) AS time_share,
       CASE WHEN seconds IS NOT NULL
            THEN (rank() OVER (PARTITION BY run_id ORDER BY seconds DESC NULLS LAST))::INT END AS slow_rank
FROM logged_attempts
