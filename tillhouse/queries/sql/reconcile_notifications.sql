-- with: events
SELECT bucket_name, object_key, coalesce(u.n, 0) AS uploads, coalesce(e.n, 0) AS events,
    CASE WHEN u.n IS NULL THEN 'no_upload' WHEN e.n > u.n THEN 'redelivered' ELSE 'unnotified' END AS finding
FROM (SELECT bucket_name, object_key, count(*) AS n FROM landing_objects GROUP BY ALL) u
FULL JOIN (SELECT bucket_name, object_key, count(*) AS n FROM events GROUP BY ALL) e
    USING (bucket_name, object_key)
WHERE u.n IS DISTINCT FROM e.n
