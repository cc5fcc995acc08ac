-- One attempt per upload.
attempts AS (
    SELECT delivery_id AS request_id, 0 AS record_index, put_at AS requested_at, origem, delivery_id
    FROM uploads
)
