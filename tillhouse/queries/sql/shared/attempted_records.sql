-- The records of each content's first attempt. Here a file goes by its hash.
turns AS (
    SELECT a.*, sha256, text IS NOT NULL AS readable,
        row_number() OVER (ORDER BY requested_at, request_id, record_index) AS turn
    FROM attempts a LEFT JOIN uploads USING (delivery_id)
),
first_turns AS (
    SELECT * FROM turns WHERE sha256 IS NOT NULL QUALIFY turn = min(turn) OVER (PARTITION BY sha256)
),
records AS (
    SELECT sha256 AS file_id, origem, turn AS received_at, parsed.* EXCLUDE (delivery_id)
    FROM first_turns JOIN parsed USING (delivery_id)
)
