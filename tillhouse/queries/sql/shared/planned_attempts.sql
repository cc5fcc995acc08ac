-- One attempt per content that the ledger doesn't show as completed.
attempts AS (
    SELECT delivery_id AS request_id, 0 AS record_index, put_at AS requested_at, origem, delivery_id
    FROM planned
    WHERE action <> 'skip'
)
