-- Runs of available changes, numbered by counting the changes that break them.
WITH w AS (
    SELECT string_agg(chr(c), '') AS ws FROM (SELECT unnest([9,10,11,12,13,32,133,160,5760,8192,8193,8194,8195,8196,8197,8198,8199,8200,8201,8202,8232,8233,8239,8287,12288]) AS c)
), c AS (
    SELECT d.*, nfc_normalize(trim(current_club, ws)) AS club, coalesce(op IN ('c', 'u') AND transfer_status = 'available', false) AS av
    FROM (SELECT DISTINCT * FROM listing_changes) d, w
), m AS (
    SELECT *, row_number() OVER o AS n, coalesce(club <> lag(club) OVER o, false) AS moved FROM c WINDOW o AS (PARTITION BY player_id ORDER BY lsn, change_id)
), r AS (
    SELECT *, sum(CASE WHEN moved OR NOT av THEN 1 ELSE 0 END) OVER (PARTITION BY player_id ORDER BY n) AS run FROM m
), s AS (
    SELECT player_id, run, min(n) AS a, max(n) AS b FROM r WHERE av GROUP BY ALL
)
SELECT s.player_id, f.lsn, f.changed_at AS listed_at, e.changed_at AS ended_at,
       CAST(floor((epoch_us(e.changed_at) - epoch_us(f.changed_at)) / 86400000000) AS BIGINT) AS days,
       CASE WHEN e.n IS NULL THEN 'open' WHEN e.op = 'd' THEN 'delisted' WHEN e.moved THEN 'moved' ELSE 'withdrawn' END AS outcome,
       f.market_value_euro AS first_value, l.market_value_euro AS last_value
FROM s JOIN m f ON f.player_id = s.player_id AND f.n = s.a JOIN m l ON l.player_id = s.player_id AND l.n = s.b
LEFT JOIN m e ON e.player_id = s.player_id AND e.n = s.b + 1
