-- with: backlog, cleaning
SELECT file_id, linha_origem, COLUMNS('^clean_(.*)') AS "\1" FROM cleaned
