-- with: backlog, cleaning, rules, files
SELECT b.file_id,
    if(c.file_id IS NULL, status, 'concluido') AS status,
    coalesce(c.linhas_total, b.linhas_total) AS linhas_total,
    coalesce(c.linhas_validas, b.linhas_validas) AS linhas_validas,
    coalesce(c.linhas_rejeitadas, b.linhas_rejeitadas) AS linhas_rejeitadas,
    c.file_id IS NOT NULL AS updated
FROM bronze_arquivos b
LEFT JOIN (FROM counters WHERE NOT blocked) c ON c.file_id = if(status <> 'concluido', b.file_id, NULL)
