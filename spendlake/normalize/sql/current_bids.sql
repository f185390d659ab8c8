-- The last-numbered record of each bid of the study period.
SELECT *
FROM licitacoes
WHERE ano BETWEEN 2023 AND 2025
  AND cod_ug IS NOT NULL AND num_licitacao IS NOT NULL AND doc_fornecedor IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cod_ug, num_licitacao, doc_fornecedor ORDER BY id_registro DESC) = 1
