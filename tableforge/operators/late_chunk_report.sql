-- Chunks that landed after a newer load of the same league and season had started.
WITH chunks AS (
    SELECT load_id, chunk_no, any_value(league) AS league, any_value(season) AS season,
           any_value(load_started_at) AS started, count(*) AS rows, max(loaded_at) AS landed_at
    FROM transfer_listings GROUP BY load_id, chunk_no
), loads AS (
    SELECT DISTINCT load_id, league, season, load_started_at FROM transfer_listings
)
SELECT c.load_id, c.chunk_no, c.rows, c.landed_at,
       arg_min(l.load_id, (l.load_started_at, l.load_id)) AS superseded_by
FROM chunks c JOIN loads l
  ON l.league = c.league AND l.season = c.season AND l.load_started_at > c.started AND l.load_started_at < c.landed_at
GROUP BY c.load_id, c.chunk_no, c.rows, c.landed_at
