-- Incomplete and repeated commitment keys.
SELECT ano, cod_ug, num_empenho, count(*) AS n_rows, count(DISTINCT id_registro) AS n_records,
       count(DISTINCT (data_empenho, valor_empenhado, doc_fornecedor, num_licitacao)) AS n_variants,
       CASE WHEN ano IS NULL OR cod_ug IS NULL OR num_empenho IS NULL THEN 'null_key'
            WHEN n_variants > 1 THEN 'conflict' ELSE 'copy' END AS problem
FROM despesas
GROUP BY ano, cod_ug, num_empenho
HAVING n_rows > 1 OR problem = 'null_key'
