-- One attempt per request, reading the object as it then was.
attempts AS (
    SELECT request_id, record_index, requested_at, r.origem, delivery_id
    FROM requests r
    LEFT JOIN uploads u
        ON u.bucket_name = r.bucket_name AND u.object_key = r.object_key AND put_at <= requested_at
    QUALIFY row_number() OVER (
        PARTITION BY request_id, record_index ORDER BY put_at DESC, delivery_id DESC
    ) = 1
)
