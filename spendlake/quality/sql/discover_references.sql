-- The pairs of columns of one type in which the parent has at least half of the child's distinct values.
WITH cells AS (
    SELECT 'despesas.' || name AS col, name, unit, value
    FROM (SELECT DISTINCT cod_ug AS unit, COLUMNS(*)::VARCHAR FROM despesas)
    UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (unit, id_registro, arquivo, recebido_em))))
    UNION ALL
    SELECT 'licitacoes.' || name, name, unit, value
    FROM (SELECT DISTINCT cod_ug AS unit, COLUMNS(*)::VARCHAR FROM licitacoes)
    UNPIVOT (value FOR name IN (COLUMNS(* EXCLUDE (unit, id_registro, arquivo, recebido_em))))
),
counted AS (
    SELECT *, regexp_extract(name, '^(ano$|data_|valor_)') AS kind,
           count(*) OVER (PARTITION BY scope, col) AS n_values, sum(n) OVER (PARTITION BY scope, col) AS n_rows
    FROM (
        SELECT 'global' AS scope, col, name, '' AS unit, value, count(*) AS n FROM cells GROUP BY col, name, value
        UNION ALL
        SELECT 'unit', col, name, unit, value, count(*) FROM cells WHERE unit IS NOT NULL GROUP BY ALL
    )
)
SELECT scope, c.col AS child, p.col AS parent, c.n_values AS n_child_values, p.n_values AS n_parent_values,
       count(*) AS n_shared, count(*) / c.n_values AS containment, (c.n_rows - sum(c.n))::BIGINT AS n_orphans
FROM counted c JOIN counted p USING (scope, kind, unit, value)
WHERE c.col <> p.col
GROUP BY scope, c.col, p.col, c.n_values, p.n_values, c.n_rows
HAVING 2 * count(*) >= c.n_values
