-- with: backlog, cleaning, rules
SELECT file_id, linha_origem, venda_id_origem FROM flagged WHERE bad_id
