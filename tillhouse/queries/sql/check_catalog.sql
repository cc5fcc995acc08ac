-- with: backlog, cleaning, rules
SELECT file_id, linha_origem, produto, categoria FROM flagged WHERE bad_product
