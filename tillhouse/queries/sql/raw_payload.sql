-- with: backlog, cleaning
SELECT file_id, linha_origem, payload_raw FROM cleaned
