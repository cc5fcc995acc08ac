SELECT filial, count(*) AS total FROM silver_vendas GROUP BY ROLLUP (filial)
