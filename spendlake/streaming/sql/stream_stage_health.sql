-- Attempts per stage in windows of four weeks, one starting every Monday.
-- uses: logged_attempts
SELECT stage, to_timestamp(epoch(date_trunc('week', make_timestamp(epoch_us(started_at)))) - weeks_back * 604800)
           AS window_start,
       count(*) AS n_attempts, count(*) FILTER (WHERE status <> 'ok') AS n_failed,
       coalesce(sum(rows_out) FILTER (WHERE status = 'ok'), 0)::BIGINT AS rows_written, max(seconds) AS max_seconds
FROM (SELECT *, unnest([0, 1, 2, 3]) AS weeks_back FROM logged_attempts)
GROUP BY ALL
