-- Commitments per unit and year once the expense records that lack only a year or a municipality are repaired.
-- uses: judged_records, kept_records
WITH retried AS (
    SELECT field, amount, coalesce(ano, year(field['data_empenho']::DATE)::INT) AS ano
    FROM judged_records
    WHERE categoria = 'despesas' AND problem IS NULL AND reason IS NOT NULL
      AND (field['cod_municipio'] IS NOT NULL OR field['cod_ug'] IN (SELECT field['cod_ug'] FROM kept_records))
      AND field['cod_ug'] || field['cod_uo'] || field['num_empenho'] || field['data_empenho']
          || field['valor_empenhado'] || field['doc_fornecedor'] || field['cod_fonte'] || field['cod_programa']
          || field['cod_acao'] IS NOT NULL
),
per_commitment AS (
    SELECT field['cod_ug'] AS cod_ug, ano, first(amount ORDER BY field['data_empenho'] DESC, amount DESC) AS amount,
           bool_and(recovered) AS added, count_if(recovered) AS n_recovered
    FROM (SELECT field, amount, ano, false AS recovered FROM kept_records WHERE categoria = 'despesas'
          UNION ALL SELECT *, true FROM retried WHERE ano BETWEEN 2023 AND 2025)
    GROUP BY field['cod_ug'], ano, field['num_empenho']
)
SELECT cod_ug, ano, count(*) AS n_empenhos, sum(amount) AS total_empenhado, count_if(added)::BIGINT AS n_added,
       sum(n_recovered)::BIGINT AS n_recovered
FROM per_commitment
GROUP BY cod_ug, ano
