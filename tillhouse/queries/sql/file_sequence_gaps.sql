SELECT origem, batch_date, previous + 1 AS first_missing, number - 1 AS last_missing,
    number - previous - 1 AS missing_files
FROM (
    SELECT *, lag(number, 1, 0) OVER (PARTITION BY origem, batch_date ORDER BY number) AS previous
    FROM (
        SELECT origem, string_split(original_name, '_')[3] AS batch_date,
            try_cast(regexp_extract(original_name, '([0-9]+)\.csv$', 1) AS BIGINT) AS number
        FROM bronze_arquivos
        WHERE regexp_full_match(original_name, 'VENDAS_[^_]+_[0-9]{8}(_FALHA)?_[0-9]{1,9}\.csv')
    )
)
WHERE number > previous + 1
