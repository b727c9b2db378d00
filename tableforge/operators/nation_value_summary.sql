-- Current listings (newest load per league and season) per nation.
WITH loads AS (
    SELECT DISTINCT load_id, league, season, load_started_at FROM transfer_listings
), newest AS (
    SELECT league, season, arg_max(load_id, (load_started_at, load_id)) AS load_id FROM loads GROUP BY league, season
)
SELECT nation, count(*) AS listings, count(*) FILTER (transfer_status = 'available') AS available,
       CAST(sum(market_value_euro) AS BIGINT) AS total_value
FROM transfer_listings WHERE load_id IN (SELECT load_id FROM newest) GROUP BY nation
