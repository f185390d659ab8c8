-- Commitments, suppliers and money per year and municipality of the managing unit.
-- uses: commitments, managing_units, municipalities
SELECT cod_municipio, nome_municipio, ano, count(*) AS n_empenhos,
       count(DISTINCT doc_fornecedor) AS n_fornecedores, coalesce(sum(valor_empenhado), 0) AS total_empenhado
FROM commitments LEFT JOIN managing_units USING (cod_ug) LEFT JOIN municipalities USING (cod_municipio)
GROUP BY cod_municipio, nome_municipio, ano
