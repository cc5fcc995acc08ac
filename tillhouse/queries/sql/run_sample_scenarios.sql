SELECT 'VENDAS_' || filial || '_20260723_' || file.sequence || '.csv' AS file_name,
    'ok' AS first_status, 'duplicado' AS second_status,
    (20 - file.rejects)::BIGINT AS silver_rows, file.rejects::BIGINT AS reject_rows,
    file.reasons::BIGINT AS reasons
FROM (
    SELECT filial, unnest([
        {sequence: '001', rejects: 0, reasons: 0},
        {sequence: '002', rejects: 5, reasons: 5},
        {sequence: '003', rejects: 2, reasons: 1},
        {sequence: 'FALHA_001', rejects: 0, reasons: 0}
    ]) AS file
    FROM branches WHERE regexp_full_match(filial, '[A-Za-z0-9]+')
)
