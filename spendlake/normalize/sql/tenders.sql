-- The tender entity: the last-numbered record of each tender of the study period.
SELECT cod_ug, num_licitacao, ano, data_licitacao, valor_licitacao, modalidade, objeto
FROM licitacoes
WHERE ano BETWEEN 2023 AND 2025 AND cod_ug IS NOT NULL AND num_licitacao IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cod_ug, num_licitacao ORDER BY id_registro DESC) = 1
