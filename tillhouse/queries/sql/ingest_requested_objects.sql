-- with: uploads, parsing, manual_requests, requested_attempts, attempted_records, cleaning, rules, files, outcomes
SELECT request_id, origem, delivery_id, sha256, status, validas, rejeitadas, gravadas FROM outcomes
