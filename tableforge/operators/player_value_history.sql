-- Per player and load where it appears: distinct records, its single value, the value at its previous appearance and the change.
WITH d AS (
    SELECT DISTINCT league, season, load_id, load_started_at, chunk_no, current_club, player_name, position, age,
           nation, id, market_value_euro, contract_end_date, transfer_status
    FROM transfer_listings
    WHERE current_club IS NOT NULL AND player_name IS NOT NULL
), p AS (
    SELECT league, season, current_club, player_name, load_id, load_started_at, count(*) AS records,
           CASE WHEN count(DISTINCT market_value_euro) = 1 THEN max(market_value_euro) END AS value
    FROM d GROUP BY ALL
)
SELECT league, season, current_club, player_name, load_id, load_started_at, records, value,
       lag(value) OVER w AS previous_value,
       value - lag(value) OVER w AS change
FROM p
WINDOW w AS (PARTITION BY league, season, current_club, player_name ORDER BY load_started_at, load_id)
