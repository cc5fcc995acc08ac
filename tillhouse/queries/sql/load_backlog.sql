-- with: registered_backlog, cleaning, rules, files
SELECT origem, records, coalesce(stored, 0) AS stored,
    coalesce(valid, 0) - coalesce(stored, 0) AS deduplicated,
    coalesce(rejected, 0) AS rejected,
    coalesce(registered, 0) - coalesce(valid, 0) - coalesce(rejected, 0) AS blocked,
    records - coalesce(registered, 0) AS held_back
FROM (SELECT origem, count(*) AS records FROM raw_records GROUP BY ALL)
LEFT JOIN (
    SELECT origem, count(*) AS registered,
        count(*) FILTER (motivo IS NULL AND NOT blocked) AS valid,
        count(motivo) FILTER (NOT blocked) AS rejected
    FROM classified JOIN counters USING (file_id) GROUP BY ALL
) USING (origem)
LEFT JOIN (
    SELECT origem, count(*) AS stored
    FROM first_candidates ANTI JOIN silver_vendas USING (origem, venda_id_origem) GROUP BY ALL
) USING (origem)
