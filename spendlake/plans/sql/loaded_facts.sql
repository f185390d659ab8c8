-- The commitments and tenders that the CSV files give, and whether each one's tender is among them.
-- uses: kept_records
WITH winners AS (
    SELECT if(categoria = 'despesas', 'empenho', 'licitacao') AS entity, ano, amount,
           field['cod_ug'] AS cod_ug, field['num_licitacao'] AS num_licitacao
    FROM kept_records
    WHERE wins
)
SELECT w.*, t.cod_ug IS NOT NULL AS linked
FROM winners w
LEFT JOIN winners t ON t.entity = 'licitacao' AND t.cod_ug = w.cod_ug AND t.num_licitacao = w.num_licitacao
