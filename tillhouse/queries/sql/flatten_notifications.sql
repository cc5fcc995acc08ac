-- with: events
SELECT notification_id, record_index, received_at, bucket_name, object_key, copies FROM events
