-- with: uploads, parsing
SELECT delivery_id, linha_origem, line FROM split_lines WHERE linha_origem > 1
