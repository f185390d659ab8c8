-- Commitments with their managing unit, municipality, supplier and tender as sub-documents.
-- uses: commitments, managing_units, municipalities, suppliers, tenders
SELECT c.* EXCLUDE (doc_fornecedor, historico),
       CASE WHEN u.cod_ug IS NOT NULL THEN {
           'cod_ug': u.cod_ug,
           'nome_ug': nome_ug,
           'municipio': CASE WHEN m.cod_municipio IS NOT NULL THEN struct_pack(m.cod_municipio, nome_municipio) END
       } END AS unidade_gestora,
       CASE WHEN s.doc_fornecedor IS NOT NULL THEN struct_pack(s.doc_fornecedor, nome_fornecedor) END AS fornecedor,
       CASE WHEN t.cod_ug IS NOT NULL THEN struct_pack(t.num_licitacao, valor_licitacao) END AS licitacao
FROM commitments c
LEFT JOIN managing_units u ON u.cod_ug = c.cod_ug
LEFT JOIN municipalities m ON m.cod_municipio = u.cod_municipio
LEFT JOIN suppliers s ON s.doc_fornecedor = c.doc_fornecedor
LEFT JOIN tenders t ON t.cod_ug = c.cod_ug AND t.num_licitacao = c.num_licitacao
