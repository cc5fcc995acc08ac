-- The backlog's records whose file is in the ledger, as the records to validate.
records AS (SELECT * FROM raw_records SEMI JOIN bronze_arquivos USING (file_id))
