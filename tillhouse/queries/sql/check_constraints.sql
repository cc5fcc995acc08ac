-- with: backlog, cleaning, rules, files
SELECT file_id, linha_origem, violation, linhas_total AS blocked_records
FROM classified JOIN counters USING (file_id)
WHERE violation IS NOT NULL
