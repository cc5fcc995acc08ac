-- with: backlog, cleaning, rules
SELECT file_id, linha_origem, units AS quantidade, price AS valor_unitario, total AS valor_total
FROM checked
