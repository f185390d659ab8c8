-- Documents, money and commitment-tender links per collection.
-- uses: jdbc_load, commitments, tenders
WITH linked AS (SELECT valor_empenhado FROM commitments SEMI JOIN tenders USING (cod_ug, num_licitacao))
SELECT entity AS collection, n_rows AS n_documents, n_rows AS n_ids,
       if(entity = 'licitacao', (SELECT coalesce(sum(valor_empenhado), 0) FROM linked), total) AS total,
       if(entity IN ('licitacao', 'empenho'), (SELECT count(*) FROM linked), 0) AS n_links
FROM jdbc_load
