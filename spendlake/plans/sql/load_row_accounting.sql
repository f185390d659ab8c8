-- The CSV records by category and fate.
-- uses: judged_records, kept_records
WITH fates AS (
    SELECT categoria, amount,
           CASE WHEN reason = 'bad_header' THEN 'bad_header' WHEN reason = 'field_count' THEN 'malformed'
                WHEN reason IS NOT NULL THEN 'invalid' ELSE 'out_of_period' END AS fate
    FROM judged_records
    WHERE reason IS NOT NULL OR ano NOT BETWEEN 2023 AND 2025
    UNION ALL
    SELECT categoria, amount, if(wins, 'loaded', 'collapsed') FROM kept_records
),
cells AS (
    SELECT categoria, unnest(['bad_header', 'malformed', 'invalid', 'out_of_period', 'loaded', 'collapsed']) AS fate
    FROM unnest(['despesas', 'licitacoes']) AS c(categoria)
)
SELECT categoria, fate, count(f.fate) AS n_records,
       CASE WHEN fate IN ('out_of_period', 'loaded', 'collapsed') THEN coalesce(sum(amount), 0) END AS total
FROM cells LEFT JOIN fates f USING (categoria, fate)
GROUP BY categoria, fate
