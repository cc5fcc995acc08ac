WITH sent AS (SELECT origem AS filial, timezone('UTC', received_at)::DATE AS day FROM bronze_arquivos),
calendar AS (
    SELECT filial,
        unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM sent))::DATE AS day
    FROM branches
)
SELECT filial, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS silent_days
FROM (
    SELECT *, day - (row_number() OVER (PARTITION BY filial ORDER BY day))::INT AS stretch
    FROM calendar ANTI JOIN sent USING (filial, day)
)
GROUP BY filial, stretch
