-- The records of the reread files.
records AS (
    SELECT delivery_id AS file_id, origem, parsed.* EXCLUDE (delivery_id)
    FROM uploads JOIN parsed USING (delivery_id)
)
