-- with: backlog, cleaning, rules
SELECT file_id, linha_origem, quantidade FROM flagged WHERE bad_quantity
