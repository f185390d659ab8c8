-- Files, records and repeats by category and year, with totals.
-- uses: union_extracts
SELECT (grouping(categoria) + grouping(ano))::INT AS level, categoria, ano,
       count(DISTINCT (categoria, arquivo)) AS n_files, count(*) AS n_records,
       count(*) - count(DISTINCT (categoria, id_registro)) AS n_repeats
FROM union_extracts
GROUP BY ROLLUP (categoria, ano)
