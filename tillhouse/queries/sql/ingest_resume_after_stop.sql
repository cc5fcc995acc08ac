-- with: uploads, parsing, upload_attempts, attempted_records, cleaning, rules, files, outcomes
SELECT o.sha256, original_name, o.origem, size_bytes,
    if(o.status = 'ok', 'concluido', 'processando') AS status,
    if(o.status = 'ok', validas + rejeitadas, NULL) AS linhas_total,
    if(o.status = 'ok', validas, NULL) AS linhas_validas,
    if(o.status = 'ok', rejeitadas, NULL) AS linhas_rejeitadas,
    gravadas AS silver_rows, rejeitadas AS reject_rows, faturamento
FROM outcomes o JOIN first_uploads USING (delivery_id)
