-- Current listings with the newest statistics of the same league, season, club and player.
WITH w AS (
    SELECT string_agg(chr(c), '') AS ws FROM (SELECT unnest([9,10,11,12,13,32,133,160,5760,8192,8193,8194,8195,8196,8197,8198,8199,8200,8201,8202,8232,8233,8239,8287,12288]) AS c)
), newest AS (
    SELECT league, season, arg_max(load_id, (load_started_at, load_id)) AS load_id FROM transfer_listings GROUP BY ALL
), s AS (
    SELECT key.league AS league, key.season AS season, nfc_normalize(trim(key.team, ws)) AS club, nfc_normalize(trim(key.player, ws)) AS player,
           playing_time.mp AS matches, playing_time.mins AS minutes, performance.gls AS goals, performance.ast AS assists, fetched_at
    FROM player_stats, w
    QUALIFY row_number() OVER (PARTITION BY league, season, club, player ORDER BY fetched_at DESC NULLS LAST, minutes DESC NULLS LAST,
                               matches DESC NULLS LAST, goals DESC NULLS LAST, assists DESC NULLS LAST) = 1
), l AS (
    SELECT t.*, nfc_normalize(trim(current_club, ws)) AS club, nfc_normalize(trim(player_name, ws)) AS player
    FROM transfer_listings t, w WHERE load_id IN (SELECT load_id FROM newest)
)
SELECT record_id, player_name, current_club, position, market_value_euro, coalesce(transfer_status = 'available', false) AS is_available,
       matches, minutes, goals, assists, market_value_euro / nullif(goals + assists, 0) AS euro_per_involvement
FROM l LEFT JOIN s USING (league, season, club, player)
