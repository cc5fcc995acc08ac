SELECT origem, count(*) AS files, count(*) - count(delay) AS undated,
    count(*) FILTER (delay < 0) AS dated_ahead,
    count(*) FILTER (delay >= 2) AS late,
    avg(delay) FILTER (delay >= 2) AS mean_days_when_late,
    max(delay)::INT AS max_days
FROM (
    SELECT origem,
        CASE WHEN regexp_full_match(original_name, 'VENDAS_[^_]+_[0-9]{8}(_FALHA)?_[0-9]{1,9}\.csv')
            THEN timezone('UTC', received_at)::DATE
                - try_strptime(string_split(original_name, '_')[3], '%Y%m%d')::DATE
        END AS delay
    FROM bronze_arquivos
)
GROUP BY origem
