-- Per league and season: number of loads, the newest load and its age in days at 2025-01-01.
WITH loads AS (
    SELECT load_id, any_value(league) AS league, any_value(season) AS season,
           any_value(load_started_at) AS load_started_at, count(*) AS records
    FROM transfer_listings GROUP BY load_id
)
SELECT league, season, count(*) AS loads,
       arg_max(load_id, (load_started_at, load_id)) AS newest_load_id,
       max(load_started_at) AS newest_started_at,
       arg_max(records, (load_started_at, load_id)) AS newest_records,
       CAST(DATE '2025-01-01' - CAST(timezone('UTC', max(load_started_at)) AS DATE) AS INTEGER) AS days_since_newest
FROM loads GROUP BY league, season
