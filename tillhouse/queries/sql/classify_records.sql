-- with: backlog, cleaning, rules, files
SELECT file_id, linha_origem, motivo, detalhe FROM classified
