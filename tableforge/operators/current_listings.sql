-- Rows of the newest load of each league and season.
WITH loads AS (
    SELECT DISTINCT load_id, league, season, load_started_at FROM transfer_listings
), newest AS (
    SELECT league, season, arg_max(load_id, (load_started_at, load_id)) AS load_id FROM loads GROUP BY league, season
)
SELECT record_id, load_id, league, season, current_club, player_name, position, age, nation, id,
       market_value_euro, contract_end_date, transfer_status
FROM transfer_listings WHERE load_id IN (SELECT load_id FROM newest)
