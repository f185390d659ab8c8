-- The commitments after merging in the republished ones, with what happened to each.
-- uses: current_commitments, republished_commitments
SELECT ano, cod_ug, num_empenho, n.data_empenho, n.valor_empenhado, n.doc_fornecedor, n.num_licitacao,
       CASE WHEN o.id_registro IS NULL THEN 'inserted'
            WHEN n.data_empenho IS DISTINCT FROM o.data_empenho
              OR n.valor_empenhado IS DISTINCT FROM o.valor_empenhado
              OR n.doc_fornecedor IS DISTINCT FROM o.doc_fornecedor
              OR n.num_licitacao IS DISTINCT FROM o.num_licitacao THEN 'updated'
            ELSE 'unchanged' END AS action
FROM republished_commitments n LEFT JOIN current_commitments o USING (ano, cod_ug, num_empenho)
UNION ALL
SELECT ano, cod_ug, num_empenho, data_empenho, valor_empenhado, doc_fornecedor, num_licitacao, 'kept'
FROM current_commitments ANTI JOIN republished_commitments USING (ano, cod_ug, num_empenho)
