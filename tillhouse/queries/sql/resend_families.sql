-- with: backlog, cleaning
WITH RECURSIVE mentions AS (
    SELECT DISTINCT file_id, min(file_id) OVER (PARTITION BY origem, clean_venda_id_origem) AS other
    FROM cleaned
    WHERE clean_venda_id_origem <> ''
),
links AS (SELECT file_id, other FROM mentions UNION SELECT other, file_id FROM mentions),
sizes AS (SELECT file_id, count(*) AS n FROM raw_records GROUP BY file_id),
reached (file_id, start) AS (
    SELECT file_id, file_id FROM sizes
    UNION
    SELECT other, start FROM reached JOIN links USING (file_id) WHERE start < other
)
SELECT file_id, family_id,
    count(*) OVER (PARTITION BY family_id) AS family_files,
    (sum(n) OVER (PARTITION BY family_id))::BIGINT AS family_records
FROM (SELECT file_id, min(start) AS family_id FROM reached GROUP BY file_id) JOIN sizes USING (file_id)
