-- with: events
SELECT to_timestamp(floor(epoch(n.received_at) / 3600) * 3600) AS hour_start,
    count(DISTINCT notification_id) AS notifications,
    count(*) - count(record_index) AS without_event,
    count(record_index) AS events,
    count(DISTINCT (bucket_name, object_key)) FILTER (record_index IS NOT NULL) AS objects
FROM (SELECT DISTINCT notification_id, received_at FROM bucket_notifications) n
LEFT JOIN events USING (notification_id)
GROUP BY hour_start
