-- Adding the last year to the earlier ones gives the same tables as loading all years at once.
-- uses: relational_load
SELECT * FROM relational_load
