-- with: backlog, cleaning, rules
SELECT file_id, linha_origem, reason AS motivo, detail AS detalhe, broken_limit AS violation
FROM checked
