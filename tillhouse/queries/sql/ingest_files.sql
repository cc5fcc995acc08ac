-- with: uploads, parsing, upload_attempts, attempted_records, cleaning, rules, files, outcomes
SELECT delivery_id, sha256, origem, status, validas, rejeitadas, gravadas FROM outcomes
