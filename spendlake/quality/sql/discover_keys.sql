-- The distinct values of each combination of six columns, and the minimal near keys among them.
WITH column_sets AS (
    SELECT mask, list_filter([1, 2, 3, 4, 5, 6], lambda place: (mask >> (place - 1)) & 1 = 1) AS places
    FROM range(1, 64) AS masks(mask)
),
counted AS (
    SELECT *, (
        SELECT count(DISTINCT list_select(
            [ano::VARCHAR, cod_municipio, cod_ug, cod_uo, num_empenho, doc_fornecedor], places))
        FROM despesas) AS n_distinct
    FROM column_sets
),
judged AS (
    SELECT *, n_distinct * 100 >= 95 * (SELECT count(DISTINCT id_registro) FROM despesas) AS near_key FROM counted
)
SELECT array_to_string(list_select(
           ['ano', 'cod_municipio', 'cod_ug', 'cod_uo', 'num_empenho', 'doc_fornecedor'], places), '+') AS column_set,
       n_distinct, near_key,
       near_key AND NOT EXISTS (FROM judged s WHERE s.near_key AND s.mask < j.mask AND s.mask & j.mask = s.mask)
           AS minimal
FROM judged j
