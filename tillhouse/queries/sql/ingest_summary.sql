-- with: uploads, parsing, upload_attempts, attempted_records, cleaning, rules, files, outcomes
SELECT *,
    (coalesce(
        (2 * (faturamento_total * 100)::HUGEINT + quantidade_vendas) // nullif(2 * quantidade_vendas, 0), 0
    )::BIGINT * 0.01)::DECIMAL(14, 2) AS ticket_medio
FROM (
    SELECT delivery_id, object_key, sha256, status = 'duplicado' AS duplicado, validas, rejeitadas,
        (sum(faturamento) OVER (ORDER BY turn))::DECIMAL(16, 2) AS faturamento_total,
        (sum(gravadas) OVER (ORDER BY turn))::BIGINT AS quantidade_vendas
    FROM outcomes JOIN landing_objects USING (delivery_id)
    WHERE status <> 'falha'
)
