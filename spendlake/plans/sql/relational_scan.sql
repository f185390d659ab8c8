-- The stored commitment table: each commitment with its own id and those of its parents.
-- uses: commitments, tenders
SELECT ids[1] AS id, * EXCLUDE (ids), ids[2] AS unidade_gestora_id, ids[3] AS unidade_orcamentaria_id,
       ids[4] AS fornecedor_id, ids[5] AS fonte_recurso_id, ids[6] AS acao_id, ids[7] AS licitacao_id,
       ids[8] AS obra_id
FROM (
    SELECT c.*, list_transform(
        [[c.ano::VARCHAR, c.cod_ug, num_empenho], [c.cod_ug], [c.cod_ug, cod_uo], [doc_fornecedor], [cod_fonte],
         [cod_programa, cod_acao], [t.cod_ug, t.num_licitacao], [c.cod_ug, cod_obra]],
        lambda parts: CASE WHEN list_count(parts) = len(parts) THEN
            sha256(array_to_string(list_transform(parts, lambda part: length(part) || ':' || part), ''))[:32] END
    ) AS ids
    FROM commitments c LEFT JOIN tenders t ON t.cod_ug = c.cod_ug AND t.num_licitacao = c.num_licitacao
)
