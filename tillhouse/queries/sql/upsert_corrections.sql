-- with: backlog, cleaning, rules, files
WITH latest AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY origem, venda_id_origem ORDER BY received_at DESC, file_id DESC, linha_origem DESC
    ) = 1
)
SELECT origem, venda_id_origem, if(count(venda_sk) = 0, 'inserted', 'updated') AS action,
    c.file_id, c.linha_origem, c.valor_total,
    (c.valor_total - coalesce(sum(s.valor_total), 0))::DECIMAL(16, 2) AS revenue_change
FROM latest c LEFT JOIN silver_vendas s USING (origem, venda_id_origem)
GROUP BY origem, venda_id_origem, c.file_id, c.linha_origem, c.valor_total
HAVING bool_or(
    (c.filial, c.produto, c.categoria, c.data_venda, c.quantidade, c.valor_unitario, c.valor_total)
    IS DISTINCT FROM
    (s.filial, s.produto, s.categoria, s.data_venda, s.quantidade, s.valor_unitario, s.valor_total)
)
