-- The records of every upload as the records to clean.
records AS (SELECT * FROM parsed)
