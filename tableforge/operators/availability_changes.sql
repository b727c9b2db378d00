-- Transfer status flips between consecutive versions of a listing; a delete breaks the chain.
WITH d AS (SELECT DISTINCT * FROM listing_changes), p AS (
    SELECT *, lag(op) OVER w AS prev_op, lag(transfer_status) OVER w AS prev_status
    FROM d WINDOW w AS (PARTITION BY player_id ORDER BY lsn, change_id)
)
SELECT player_id, lsn, changed_at, prev_status AS from_status, transfer_status AS to_status,
       transfer_status = 'available' AS now_available, market_value_euro
FROM p
WHERE op IN ('c', 'u') AND prev_op IN ('c', 'u') AND transfer_status IS NOT NULL AND prev_status IS NOT NULL
  AND transfer_status <> prev_status
