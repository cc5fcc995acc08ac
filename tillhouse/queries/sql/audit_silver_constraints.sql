SELECT file_id, count(*) AS stored_rows,
    count(*) FILTER (least(quantidade, valor_unitario, valor_total) <= 0 OR mismatch) AS bad_rows,
    count(*) FILTER (quantidade <= 0) AS bad_quantity,
    count(*) FILTER (valor_unitario <= 0) AS bad_price,
    count(*) FILTER (valor_total <= 0) AS bad_total,
    count(*) FILTER (mismatch) AS total_mismatch
FROM (SELECT *, valor_total <> quantidade * valor_unitario::DECIMAL(24, 2) AS mismatch FROM silver_vendas)
GROUP BY file_id
HAVING bad_rows > 0
