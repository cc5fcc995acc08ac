-- with: uploads, parsing, registration, planned_attempts, attempted_records, cleaning, rules, files
SELECT s.origem, venda_id_origem, sha256, known_file_id AS resumed_file_id, linha_origem,
    filial, categoria, produto, data_venda, quantidade, valor_unitario, valor_total
FROM (FROM first_candidates ANTI JOIN silver_vendas USING (origem, venda_id_origem)) s
JOIN planned ON sha256 = s.file_id
