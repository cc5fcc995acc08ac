SELECT motivo, count(*) AS total, rank() OVER (ORDER BY count(*) DESC) AS total_rank
FROM silver_vendas_rejeitadas
GROUP BY motivo
