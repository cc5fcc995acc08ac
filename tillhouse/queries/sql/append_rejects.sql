-- with: backlog, cleaning, rules, files
SELECT * FROM rejects ANTI JOIN silver_vendas_rejeitadas USING (file_id, linha_origem)
