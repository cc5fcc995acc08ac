-- One load request per arrival event.
requests AS (
    SELECT notification_id AS request_id, record_index, received_at AS requested_at,
        bucket_name, object_key, origem
    FROM events
)
