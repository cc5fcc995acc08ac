-- with: backlog, cleaning, rules, files
SELECT file_id, linha_origem, origem, clean_venda_id_origem AS venda_id_origem, repeated
FROM classified
WHERE reason IS NULL
