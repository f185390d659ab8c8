-- The accepted CSV records of the study period; one record wins each commitment and tender.
-- uses: judged_records
SELECT *, row_number() OVER (
    PARTITION BY categoria, field['cod_ug'],
                 if(categoria = 'despesas', ano || field['num_empenho'], field['num_licitacao'])
    ORDER BY ano DESC, field['data_empenho'] DESC, field['data_licitacao'] DESC, amount DESC,
             field['num_licitacao'] DESC NULLS LAST) = 1 AS wins
FROM judged_records
WHERE reason IS NULL AND ano BETWEEN 2023 AND 2025
