-- The rejected expense records.
-- uses: judged_records
SELECT arquivo AS source_file, if(problem IS NULL, 'conform', 'read') AS stage, reason, linha AS raw
FROM judged_records
WHERE categoria = 'despesas' AND reason IS NOT NULL
