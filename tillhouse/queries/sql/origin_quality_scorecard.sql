WITH dated AS (
    SELECT *, date_trunc('month', timezone('UTC', received_at))::DATE AS month_start FROM bronze_arquivos
),
loads AS (
    SELECT origem, month_start, count(*) AS files,
        count(*) FILTER (status = 'concluido') AS completed,
        coalesce(sum(linhas_total) FILTER (status = 'concluido'), 0)::BIGINT AS records,
        coalesce(sum(linhas_rejeitadas) FILTER (status = 'concluido'), 0)::BIGINT AS rejected,
        rejected / nullif(records, 0) AS reject_rate
    FROM dated
    GROUP BY origem, month_start
),
reasons AS (
    SELECT origem, month_start, motivo AS top_motivo
    FROM dated JOIN silver_vendas_rejeitadas USING (file_id)
    GROUP BY origem, month_start, motivo
    QUALIFY row_number() OVER (PARTITION BY origem, month_start ORDER BY count(*) DESC, motivo) = 1
)
SELECT * FROM loads LEFT JOIN reasons USING (origem, month_start)
