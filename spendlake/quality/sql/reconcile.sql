-- The expense rows lost and gained by the republished edition.
WITH target AS (
    SELECT ano, cod_ug, num_empenho, data_empenho, valor_empenhado, doc_fornecedor
    FROM despesas_republicadas
    WHERE ano IS NOT NULL
),
source AS (
    SELECT ano, cod_ug, num_empenho, data_empenho, valor_empenhado, doc_fornecedor
    FROM despesas
    WHERE ano IN (SELECT ano FROM target)
)
SELECT *, 'lost' AS side, count(*) AS n_rows FROM (FROM source EXCEPT ALL FROM target) GROUP BY ALL
UNION ALL
SELECT *, 'gained', count(*) FROM (FROM target EXCEPT ALL FROM source) GROUP BY ALL
