-- The suppliers, with the times at which each was first and last seen.
-- uses: suppliers, union_extracts
SELECT s.*, min(recebido_em) AS first_seen_at, max(recebido_em) AS last_seen_at
FROM suppliers s JOIN union_extracts USING (doc_fornecedor)
WHERE ano BETWEEN 2023 AND 2025
GROUP BY ALL
