-- After loading the oldest and then the newest load of the first league, only the newest load's rows remain.
WITH loads AS (SELECT DISTINCT load_id, league, load_started_at FROM transfer_listings),
first_league AS (SELECT min(league) AS league FROM loads)
SELECT * FROM transfer_listings
WHERE load_id = (SELECT arg_max(load_id, (load_started_at, load_id)) FROM loads WHERE league = (SELECT league FROM first_league))
