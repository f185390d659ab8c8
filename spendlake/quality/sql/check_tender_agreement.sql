-- The tender fields on which the period's rows of one tender disagree, null being a value.
SELECT cod_ug, num_licitacao, column_name, lowest, highest, has_null
FROM (
    SELECT cod_ug, num_licitacao,
           unnest(['ano', 'data_licitacao', 'valor_licitacao', 'modalidade']) AS column_name,
           unnest([min(ano)::VARCHAR, min(data_licitacao)::VARCHAR, min(valor_licitacao)::VARCHAR, min(modalidade)])
               AS lowest,
           unnest([max(ano)::VARCHAR, max(data_licitacao)::VARCHAR, max(valor_licitacao)::VARCHAR, max(modalidade)])
               AS highest,
           unnest([false, bool_or(data_licitacao IS NULL), bool_or(valor_licitacao IS NULL),
                   bool_or(modalidade IS NULL)]) AS has_null,
           unnest([count(DISTINCT [ano]), count(DISTINCT [data_licitacao]), count(DISTINCT [valor_licitacao]),
                   count(DISTINCT [modalidade])]) AS n_values
    FROM licitacoes
    WHERE ano BETWEEN 2023 AND 2025 AND cod_ug IS NOT NULL AND num_licitacao IS NOT NULL
    GROUP BY cod_ug, num_licitacao
)
WHERE n_values > 1
