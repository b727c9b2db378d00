-- Player values at the newest load against the previous load of the same league and season.
WITH loads AS (
    SELECT DISTINCT load_id, league, season, load_started_at FROM transfer_listings
), ranked AS (
    SELECT load_id, row_number() OVER (PARTITION BY league, season ORDER BY load_started_at DESC, load_id DESC) AS rk FROM loads
), per AS (
    SELECT t.league, t.season, t.current_club, t.player_name, r.rk,
           count(DISTINCT t.market_value_euro) AS nv, max(t.market_value_euro) AS v
    FROM transfer_listings t JOIN ranked r USING (load_id)
    WHERE r.rk <= 2 AND t.current_club IS NOT NULL AND t.player_name IS NOT NULL
    GROUP BY ALL
)
SELECT a.league, a.season, a.current_club, a.player_name, b.v AS previous_value, a.v AS current_value, a.v - b.v AS change
FROM per a JOIN per b USING (league, season, current_club, player_name)
WHERE a.rk = 1 AND b.rk = 2 AND a.nv = 1 AND b.nv = 1
