SELECT filial, month_start,
    coalesce(sum(valor_total) FILTER (NOT late), 0)::DECIMAL(16, 2) AS revenue_at_close,
    coalesce(sum(valor_total) FILTER (late), 0)::DECIMAL(16, 2) AS late_revenue,
    count(*) FILTER (late) AS late_sales,
    sum(valor_total)::DECIMAL(16, 2) AS faturamento,
    max(loaded::DATE - data_venda)::INT AS max_lag_days
FROM (
    SELECT *, date_trunc('month', data_venda)::DATE AS month_start,
        timezone('UTC', ingested_at) AS loaded,
        loaded >= month_start + INTERVAL 1 MONTH AS late
    FROM silver_vendas
)
GROUP BY filial, month_start
