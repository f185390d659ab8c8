-- Every rule with up to three identifying fields on its left, measured on its own; then the minimal ones that hold.
WITH fields AS (
    SELECT unnest(names) AS name, generate_subscripts(names, 1) AS place
    FROM (SELECT ['ano', 'cod_municipio', 'cod_ug', 'cod_uo', 'num_empenho', 'doc_fornecedor', 'cod_fonte',
                  'cod_programa', 'cod_acao', 'cod_obra', 'num_licitacao'] AS names)
),
cells AS (
    SELECT id_registro, name, dense_rank() OVER (PARTITION BY name ORDER BY value) AS value
    FROM (UNPIVOT (SELECT DISTINCT COLUMNS(* EXCLUDE (arquivo, recebido_em))::VARCHAR FROM despesas)
          ON COLUMNS(* EXCLUDE (id_registro)))
),
singles AS (SELECT id_registro, place, [name] AS lefts, value::HUGEINT AS value FROM cells JOIN fields USING (name)),
doubles AS (
    SELECT a.id_registro, b.place, a.lefts || b.lefts AS lefts, (a.value << 40) + b.value AS value
    FROM singles a JOIN singles b ON a.id_registro = b.id_registro AND a.place < b.place
),
triples AS (
    SELECT a.id_registro, b.place, a.lefts || b.lefts AS lefts, (a.value << 40) + b.value AS value
    FROM doubles a JOIN singles b ON a.id_registro = b.id_registro AND a.place < b.place
),
pairs AS (
    SELECT side, l.value AS left_value, r.name, count(*) AS n
    FROM (SELECT *, array_to_string(lefts, '+') AS side FROM (FROM singles UNION ALL FROM doubles UNION ALL FROM triples)) l
    JOIN cells r ON r.id_registro = l.id_registro
    GROUP BY side, l.value, r.name, r.value
),
holding AS (
    SELECT side, string_split(side, '+') AS lefts, name,
           sum(size)::BIGINT AS n_records, count(*) AS n_groups, sum(size - majority)::BIGINT AS n_deviating
    FROM (SELECT side, name, sum(n) AS size, max(n) AS majority FROM pairs GROUP BY side, left_value, name)
    GROUP BY side, name
    HAVING 100 * n_deviating <= 5 * n_records
)
SELECT side || '>' || name AS dependency, n_records, n_groups, n_deviating
FROM holding h
WHERE NOT list_contains(lefts, name)
  AND NOT EXISTS (FROM holding s WHERE s.name = h.name AND s.side <> h.side AND list_has_all(h.lefts, s.lefts))
