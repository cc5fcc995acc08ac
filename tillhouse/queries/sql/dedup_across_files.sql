-- with: backlog, cleaning, rules, files
SELECT origem, venda_id_origem, file_id, linha_origem
FROM first_candidates ANTI JOIN silver_vendas USING (origem, venda_id_origem)
