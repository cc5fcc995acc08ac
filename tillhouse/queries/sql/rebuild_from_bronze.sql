-- with: uploads, parsing, upload_attempts, attempted_records, cleaning, rules, files
SELECT file_id AS sha256, linha_origem, payload_raw, motivo, detalhe FROM rejects
