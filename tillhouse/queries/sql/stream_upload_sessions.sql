-- with: uploads
SELECT origem, min(put_at) AS first_put_at, max(put_at) AS last_put_at, count(*) AS uploads,
    count(DISTINCT etag) AS distinct_etags, sum(size_bytes)::BIGINT AS total_bytes
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY origem ORDER BY put_at) AS gaps
    FROM (
        SELECT *,
            put_at > lag(put_at) OVER (PARTITION BY origem ORDER BY put_at) + INTERVAL 30 MINUTE
                AS after_gap
        FROM uploads
    )
)
GROUP BY origem, gaps
