-- Players numbered in the order in which exports finished landing and, inside an export, of their first row.
WITH w AS (
    SELECT string_agg(chr(c), '') AS ws FROM (SELECT unnest([9,10,11,12,13,32,133,160,5760,8192,8193,8194,8195,8196,8197,8198,8199,8200,8201,8202,8232,8233,8239,8287,12288]) AS c)
), landed AS (
    SELECT league, season, export_id, row_number() OVER (ORDER BY max(landed_at), min(export_started_at), export_id, league, season) AS place
    FROM season_exports GROUP BY league, season, export_id
), named AS (
    SELECT nfc_normalize(trim(player, ws)) AS player_name, born, place, export_id, min(row_id) AS row_id
    FROM season_exports JOIN landed USING (league, season, export_id), w GROUP BY ALL
), players AS (
    SELECT player_name, born, min((place, row_id)) AS first_seen, arg_min(export_id, place) AS first_export_id, count(*) AS exports FROM named GROUP BY ALL
)
SELECT 'PLY' || lpad(CAST(row_number() OVER (ORDER BY first_seen) AS VARCHAR), 8, '0') AS player_id, player_name, born, first_export_id, exports FROM players
