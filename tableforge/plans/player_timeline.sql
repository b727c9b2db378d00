-- All events of all players from the four sources.
WITH w AS (
    SELECT string_agg(chr(c), '') AS ws FROM (SELECT unnest([9,10,11,12,13,32,133,160,5760,8192,8193,8194,8195,8196,8197,8198,8199,8200,8201,8202,8232,8233,8239,8287,12288]) AS c)
), changes AS (
    SELECT *, last_value(player_name IGNORE NULLS) OVER (PARTITION BY player_id ORDER BY lsn, change_id ROWS UNBOUNDED PRECEDING) AS name FROM listing_changes
), e AS (
    SELECT player_name AS player, load_started_at AS "at", 'listing' AS event, season, current_club AS club, market_value_euro, transfer_status,
           CAST(NULL AS BIGINT) AS minutes, CAST(NULL AS BIGINT) AS goals, CAST(NULL AS BIGINT) AS assists FROM transfer_listings
    UNION ALL SELECT name, changed_at, CASE op WHEN 'c' THEN 'create' WHEN 'u' THEN 'update' ELSE 'delete' END, NULL, current_club,
                     market_value_euro, transfer_status, NULL, NULL, NULL FROM changes
    UNION ALL SELECT player, export_started_at, 'export', season, team, NULL, NULL, playing_time_mins, performance_gls, performance_ast FROM season_exports
    UNION ALL SELECT key.player, fetched_at, 'statistics', key.season, key.team, NULL, NULL, playing_time.mins, performance.gls, performance.ast FROM player_stats
)
SELECT DISTINCT nfc_normalize(trim(player, ws)) AS player, "at", event, season, nfc_normalize(trim(club, ws)) AS club,
       market_value_euro, transfer_status, minutes, goals, assists
FROM e, w WHERE player IS NOT NULL
