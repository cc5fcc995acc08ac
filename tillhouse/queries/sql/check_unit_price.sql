-- with: backlog, cleaning, rules
SELECT file_id, linha_origem, valor_unitario FROM flagged WHERE bad_price
