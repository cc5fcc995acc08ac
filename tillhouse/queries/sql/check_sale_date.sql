-- with: backlog, cleaning, rules
SELECT file_id, linha_origem, data_venda FROM flagged WHERE bad_date
