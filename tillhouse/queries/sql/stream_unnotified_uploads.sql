-- with: events
SELECT delivery_id, bucket_name, object_key, put_at
FROM landing_objects u
WHERE NOT EXISTS (
    SELECT 1 FROM events e
    WHERE e.bucket_name = u.bucket_name AND e.object_key = u.object_key
        AND received_at BETWEEN put_at AND put_at + INTERVAL 5 MINUTE
)
