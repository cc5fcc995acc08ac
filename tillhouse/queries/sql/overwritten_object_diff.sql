-- with: uploads, parsing, uploaded_records, cleaning
WITH overwrites AS (
    SELECT delivery_id, lag(delivery_id) OVER versions AS previous_delivery_id
    FROM uploads
    WINDOW versions AS (PARTITION BY bucket_name, object_key ORDER BY put_at, delivery_id)
    QUALIFY sha256 <> lag(sha256) OVER versions
),
firsts AS (
    SELECT delivery_id AS upload, clean_venda_id_origem AS sale,
        [clean_data_venda, clean_filial, clean_produto, clean_categoria, clean_quantidade,
         clean_valor_unitario] AS fields
    FROM cleaned
    WHERE sale <> ''
    QUALIFY row_number() OVER (PARTITION BY upload, sale ORDER BY linha_origem) = 1
),
shared AS (
    SELECT delivery_id, count(*) AS ids, count(*) FILTER (a.fields <> b.fields) AS changed
    FROM overwrites
    JOIN firsts a ON a.upload = delivery_id
    JOIN firsts b ON b.upload = previous_delivery_id AND b.sale = a.sale
    GROUP BY delivery_id
)
SELECT delivery_id, previous_delivery_id,
    (SELECT count(*) FROM firsts WHERE upload = o.delivery_id) - coalesce(ids, 0) AS added,
    (SELECT count(*) FROM firsts WHERE upload = previous_delivery_id) - coalesce(ids, 0) AS removed,
    coalesce(shared.changed, 0) AS changed,
    coalesce(ids - shared.changed, 0) AS unchanged
FROM overwrites o LEFT JOIN shared USING (delivery_id)
