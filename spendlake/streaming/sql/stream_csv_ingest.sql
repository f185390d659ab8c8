-- Staged and rejected records per expense file.
-- uses: judged_records
SELECT arquivo, count(*) - count(reason) AS n_staged, count(reason) AS n_rejected,
       coalesce(sum(amount) FILTER (WHERE reason IS NULL), 0) AS total_empenhado
FROM judged_records
WHERE categoria = 'despesas' AND (reason IS NOT NULL OR ano BETWEEN 2023 AND 2025)
GROUP BY arquivo
