-- The commitments once each republished year has replaced its first edition.
-- uses: current_commitments, republished_commitments
SELECT * FROM republished_commitments
UNION ALL
SELECT * FROM current_commitments WHERE ano NOT IN (SELECT ano FROM republished_commitments)
