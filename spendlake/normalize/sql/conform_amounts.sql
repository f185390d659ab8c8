-- Amounts with a decimal comma and grouping dots as exact decimals.
SELECT id_registro, amount AS valor_empenhado,
       CASE WHEN amount IS NOT NULL THEN 'ok' WHEN text <> '' THEN 'invalid' ELSE 'blank' END AS status
FROM (
    SELECT id_registro, trim(valor_empenhado, E' \t\r\n' || chr(160)) AS text,
           CASE WHEN regexp_full_match(text, '-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]{1,2})?')
                THEN try_cast(replace(replace(text, '.', ''), ',', '.') AS DECIMAL(18, 2)) END AS amount
    FROM despesas_texto
)
