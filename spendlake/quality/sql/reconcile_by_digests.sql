-- Digests change the work, not the rows lost and gained.
-- uses: reconcile
SELECT * FROM reconcile
