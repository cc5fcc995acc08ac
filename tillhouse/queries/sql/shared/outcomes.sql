-- What each attempt does to a lake that starts empty, and the sales that it ends with.
sales AS (SELECT * FROM first_candidates),
outcomes AS (
    SELECT t.*, t.turn = f.turn AS is_first,
        CASE
            WHEN t.sha256 IS NULL THEN 'ausente'
            WHEN NOT t.readable OR blocked THEN 'falha'
            WHEN is_first THEN 'ok'
            ELSE 'duplicado'
        END AS status,
        if(status = 'ok', coalesce(linhas_validas, 0), 0) AS validas,
        if(status = 'ok', coalesce(linhas_rejeitadas, 0), 0) AS rejeitadas,
        if(status = 'ok', coalesce(stored_sales, 0), 0) AS gravadas,
        if(status = 'ok', coalesce(amount, 0), 0)::DECIMAL(16, 2) AS faturamento
    FROM turns t
    LEFT JOIN first_turns f ON f.sha256 = t.sha256
    LEFT JOIN counters c ON c.file_id = t.sha256
    LEFT JOIN (
        SELECT file_id, count(*) AS stored_sales, sum(valor_total) AS amount FROM sales GROUP BY file_id
    ) s ON s.file_id = t.sha256
)
