-- What replacing the republished years does to each tender, and the commitments that name it afterwards.
-- uses: tenders, current_commitments
WITH incoming AS (
    SELECT cod_ug, num_licitacao, ano, data_licitacao, valor_licitacao, modalidade, objeto
    FROM licitacoes_republicadas
    WHERE ano BETWEEN 2023 AND 2025 AND cod_ug IS NOT NULL AND num_licitacao IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cod_ug, num_licitacao ORDER BY id_registro DESC) = 1
),
merged AS (
    SELECT *
    FROM (SELECT *, false AS kept FROM incoming
          UNION ALL SELECT *, true FROM tenders WHERE ano NOT IN (SELECT ano FROM incoming))
    QUALIFY row_number() OVER (PARTITION BY cod_ug, num_licitacao ORDER BY ano DESC) = 1
),
naming AS (
    SELECT cod_ug, num_licitacao, count(*) AS n, sum(valor_empenhado) AS amount FROM current_commitments GROUP BY ALL
)
SELECT cod_ug, num_licitacao, m.ano, m.valor_licitacao,
       CASE WHEN t.ano IS NULL THEN 'inserted'
            WHEN m.ano IS NULL THEN 'withdrawn'
            WHEN kept THEN 'kept'
            WHEN (t.ano, t.data_licitacao, t.valor_licitacao, t.modalidade, t.objeto)
                IS DISTINCT FROM (m.ano, m.data_licitacao, m.valor_licitacao, m.modalidade, m.objeto) THEN 'updated'
            ELSE 'unchanged' END AS action,
       if(m.ano IS NULL, 0, coalesce(n, 0)) AS n_linked,
       if(m.ano IS NULL, 0, coalesce(amount, 0))::DECIMAL(38, 2) AS total_linked,
       if(m.ano IS NULL, coalesce(n, 0), 0) AS n_unlinked
FROM tenders t FULL JOIN merged m USING (cod_ug, num_licitacao) LEFT JOIN naming USING (cod_ug, num_licitacao)
