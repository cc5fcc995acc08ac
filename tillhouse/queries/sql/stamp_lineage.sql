-- with: uploads, registration
SELECT file_id, sha256, original_name, 'dry-run' AS flow_run_id, put_at AS received_at
FROM planned
WHERE action = 'new'
