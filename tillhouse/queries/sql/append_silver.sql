-- with: backlog, cleaning, rules, files
SELECT * FROM first_candidates ANTI JOIN silver_vendas USING (origem, venda_id_origem)
