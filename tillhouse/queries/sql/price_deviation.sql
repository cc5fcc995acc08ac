SELECT venda_sk, origem, produto, valor_unitario, valor_base,
    (valor_unitario - valor_base)::DECIMAL(14, 2) AS difference,
    valor_unitario / nullif(valor_base, 0) AS price_ratio
FROM silver_vendas JOIN product_catalog USING (produto)
WHERE abs(valor_unitario - valor_base) > valor_base * 0.1
