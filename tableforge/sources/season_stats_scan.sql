-- Nested statistics of one league and season, exactly as landed.
SELECT * FROM player_stats WHERE key.league = 'ARD-Crown League' AND key.season = '2425'
