-- The id of each commitment key in both editions.
SELECT *,
       sha256(array_to_string(list_transform(
           [ano::VARCHAR, cod_ug, num_empenho], lambda part: coalesce(length(part) || ':' || part, '-')
       ), ''))[:32] AS id
FROM (
    SELECT 'despesas' AS source, ano, cod_ug, num_empenho FROM despesas
    UNION
    SELECT 'despesas_republicadas', ano, cod_ug, num_empenho FROM despesas_republicadas
)
