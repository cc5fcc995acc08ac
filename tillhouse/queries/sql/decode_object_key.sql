-- with: events
SELECT DISTINCT encoded_key, object_key FROM events
