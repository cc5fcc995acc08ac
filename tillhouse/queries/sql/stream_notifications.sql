-- with: uploads, parsing, events, event_requests, requested_attempts, attempted_records, cleaning, rules, files, outcomes
SELECT request_id AS notification_id, record_index, origem, delivery_id, sha256,
    status, validas, rejeitadas, gravadas
FROM outcomes
