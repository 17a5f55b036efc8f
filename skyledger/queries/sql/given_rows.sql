-- The rows that the enclosing statement has prepared.
SELECT * FROM given
