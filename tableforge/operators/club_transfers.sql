-- Club moves between consecutive versions; a delete breaks the chain.
WITH d AS (SELECT DISTINCT * FROM listing_changes), p AS (
    SELECT *, lag(op) OVER w AS prev_op, lag(current_club) OVER w AS prev_club
    FROM d WINDOW w AS (PARTITION BY player_id ORDER BY lsn, change_id)
), n AS (
    SELECT player_id, lsn, changed_at AS moved_at,
           nfc_normalize(trim(prev_club, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS from_club,
           nfc_normalize(trim(current_club, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS to_club, market_value_euro
    FROM p WHERE op IN ('c', 'u') AND prev_op IN ('c', 'u') AND current_club IS NOT NULL AND prev_club IS NOT NULL
)
SELECT * FROM n WHERE from_club <> to_club
