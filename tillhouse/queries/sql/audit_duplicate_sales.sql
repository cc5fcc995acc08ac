SELECT * FROM (SELECT origem, venda_id_origem, count(venda_sk) AS total FROM silver_vendas GROUP BY ALL)
WHERE total >= 2
