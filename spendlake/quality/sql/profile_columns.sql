-- Nulls, blanks, lengths and the commonest value of each raw expense column.
WITH counts AS (
    SELECT column_name, value, count(id_registro) AS n
    FROM (SELECT * FROM despesas_texto UNION ALL BY NAME SELECT NULL AS id_registro)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id_registro))))
    GROUP BY column_name, value
)
SELECT column_name, coalesce(sum(n) FILTER (WHERE value IS NULL), 0)::BIGINT AS n_null,
       coalesce(sum(n) FILTER (WHERE trim(value, E' \t\r\n' || chr(160)) = ''), 0)::BIGINT AS n_blank,
       count(value) AS n_distinct, min(length(value))::INT AS min_length, max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (WHERE value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (WHERE value IS NOT NULL), 0) AS top_count
FROM counts
GROUP BY column_name
