-- Every upload with its hash, name, origin and text; the text is null unless it is valid UTF-8.
uploads AS (
    SELECT *,
        sha256(content) AS sha256,
        octet_length(content)::BIGINT AS size_bytes,
        string_split(object_key, '/')[-1] AS original_name,
        coalesce(string_split(original_name, '_')[2], 'DESCONHECIDA') AS origem,
        try(decode(content)) AS text
    FROM landing_objects
),
first_uploads AS (
    SELECT *, count(*) OVER (PARTITION BY sha256) AS uploads
    FROM uploads
    QUALIFY row_number() OVER (PARTITION BY sha256 ORDER BY put_at, delivery_id) = 1
)
