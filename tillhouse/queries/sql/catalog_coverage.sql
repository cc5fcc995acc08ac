SELECT produto, c.categoria, count(venda_sk) AS quantidade_vendas,
    coalesce(sum(valor_total), 0)::DECIMAL(16, 2) AS faturamento,
    max(data_venda) AS last_sale,
    count(*) FILTER (s.categoria <> c.categoria) AS other_category_sales,
    CASE
        WHEN c.categoria IS NULL THEN 'unlisted'
        WHEN quantidade_vendas = 0 THEN 'unsold'
        WHEN other_category_sales > 0 THEN 'recategorized'
        ELSE 'ok'
    END AS finding
FROM product_catalog c FULL JOIN silver_vendas s USING (produto)
GROUP BY produto, c.categoria
