SELECT venda_sk, produto, c.categoria AS listed_categoria, valor_base
FROM silver_vendas LEFT JOIN product_catalog c USING (produto)
