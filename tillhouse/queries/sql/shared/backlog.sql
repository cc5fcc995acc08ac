-- The backlog as the records to validate.
records AS (SELECT * FROM raw_records)
