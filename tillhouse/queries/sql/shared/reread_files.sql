-- Each completed file that has a sound copy, in the form of an upload that goes by its file id.
uploads AS (
    SELECT file_id AS delivery_id, origem, try(decode(content)) AS text
    FROM bronze_arquivos
    JOIN (SELECT DISTINCT sha256, content FROM bronze_objects WHERE sha256(content) = sha256)
        USING (sha256)
    WHERE status = 'concluido'
)
