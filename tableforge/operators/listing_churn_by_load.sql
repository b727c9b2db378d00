-- Per league, season and pair of consecutive loads: players added, removed and kept.
WITH loads AS (
    SELECT load_id, any_value(league) AS league, any_value(season) AS season, any_value(load_started_at) AS started
    FROM transfer_listings GROUP BY load_id
), pairs AS (
    SELECT league, season, lag(load_id) OVER (PARTITION BY league, season ORDER BY started, load_id) AS from_load_id,
           load_id AS to_load_id
    FROM loads
), players AS (
    SELECT DISTINCT load_id, current_club, player_name FROM transfer_listings
    WHERE current_club IS NOT NULL AND player_name IS NOT NULL
)
SELECT p.league, p.season, p.from_load_id, p.to_load_id,
       (SELECT count(*) FROM players n WHERE n.load_id = p.to_load_id AND NOT EXISTS (
            SELECT 1 FROM players o WHERE o.load_id = p.from_load_id AND o.current_club = n.current_club AND o.player_name = n.player_name)) AS added,
       (SELECT count(*) FROM players o WHERE o.load_id = p.from_load_id AND NOT EXISTS (
            SELECT 1 FROM players n WHERE n.load_id = p.to_load_id AND o.current_club = n.current_club AND o.player_name = n.player_name)) AS removed,
       (SELECT count(*) FROM players n WHERE n.load_id = p.to_load_id AND EXISTS (
            SELECT 1 FROM players o WHERE o.load_id = p.from_load_id AND o.current_club = n.current_club AND o.player_name = n.player_name)) AS kept
FROM pairs p WHERE p.from_load_id IS NOT NULL
