-- The commitments as flat documents.
-- uses: commitments
SELECT sha256(format('4:{}{}:{}{}:{}', ano, length(cod_ug), cod_ug, length(num_empenho), num_empenho))[:32] AS _id, *
FROM commitments
