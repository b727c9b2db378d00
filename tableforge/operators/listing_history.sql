-- Versions of every listing with validity intervals.
WITH d AS (SELECT DISTINCT * FROM listing_changes), v AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY player_id ORDER BY lsn, change_id) AS valid_to,
              lead(lsn) OVER (PARTITION BY player_id ORDER BY lsn, change_id) AS next_lsn
    FROM d
)
SELECT player_id, lsn, op, current_club, player_name, position, age, nation, market_value_euro, contract_end_date,
       transfer_status, changed_at AS valid_from, valid_to, next_lsn IS NULL AS is_current
FROM v WHERE op IN ('c', 'u')
