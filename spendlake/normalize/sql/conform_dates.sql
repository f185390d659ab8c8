-- Dates in either format as real dates.
SELECT id_registro, CASE WHEN year(parsed) BETWEEN 1900 AND 2099 THEN parsed END AS data_empenho,
       CASE WHEN data_empenho IS NOT NULL THEN 'ok' WHEN text <> '' THEN 'invalid' ELSE 'blank' END AS status
FROM (
    SELECT id_registro, trim(data_empenho, E' \t\r\n' || chr(160)) AS text,
           CASE WHEN regexp_full_match(text, '\d{1,2}/\d{1,2}/\d{4}|\d{4}-\d{2}-\d{2}')
                THEN try_strptime(text, ['%d/%m/%Y', '%Y-%m-%d'])::DATE END AS parsed
    FROM despesas_texto
)
