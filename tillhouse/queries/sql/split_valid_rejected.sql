-- with: backlog, cleaning, rules, files
SELECT file_id, linha_origem,
    CASE WHEN blocked THEN 'blocked' WHEN motivo IS NULL THEN 'valid' ELSE 'rejected' END AS side
FROM classified JOIN counters USING (file_id)
