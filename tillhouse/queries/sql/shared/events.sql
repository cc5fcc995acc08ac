-- The arrival events of the notification log.
events AS (
    SELECT *, coalesce(string_split(string_split(object_key, '/')[-1], '_')[2], 'DESCONHECIDA') AS origem
    FROM (
        SELECT notification_id, record_index, received_at, copies,
            element ->> '$.s3.bucket.name' AS bucket_name,
            element ->> '$.s3.object.key' AS encoded_key,
            element ->> '$.s3.object.eTag' AS object_id,
            array_to_string(
                list_transform(
                    regexp_extract_all(
                        replace(encoded_key, '+', ' '),
                        '(?i)%[CD][0-9A-F]%[89AB][0-9A-F]|%E[0-9A-F](?:%[89AB][0-9A-F]){1,2}'
                            || '|%F[0-7](?:%[89AB][0-9A-F]){1,3}|%[0-9A-F]{2}|%|[^%]+'
                    ),
                    lambda piece: coalesce(try(url_decode(piece)), chr(65533))
                ),
                ''
            ) AS object_key
        FROM (
            SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1)::INT - 1 AS record_index
            FROM (
                SELECT notification_id, received_at, count(*) AS copies,
                    json_extract(if(json_valid(body), body, NULL), '$.Records[*]') AS elements
                FROM bucket_notifications
                GROUP BY notification_id, received_at, body
            )
        )
    )
    WHERE bucket_name <> '' AND encoded_key <> ''
)
