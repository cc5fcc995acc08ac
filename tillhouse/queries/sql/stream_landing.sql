-- with: uploads, parsing, upload_attempts, attempted_records, cleaning, rules, files, outcomes, gold
SELECT filial, faturamento, quantidade_vendas, ticket_medio FROM gold WHERE mart = 'filial'
