-- Ten most valuable available players per position among current listings.
WITH loads AS (
    SELECT DISTINCT load_id, league, season, load_started_at FROM transfer_listings
), newest AS (
    SELECT league, season, arg_max(load_id, (load_started_at, load_id)) AS load_id FROM loads GROUP BY league, season
), cand AS (
    SELECT * FROM transfer_listings
    WHERE load_id IN (SELECT load_id FROM newest)
      AND transfer_status = 'available' AND market_value_euro IS NOT NULL AND position IS NOT NULL
), ranked AS (
    SELECT position, CAST(row_number() OVER (PARTITION BY position ORDER BY market_value_euro DESC, record_id) AS INTEGER) AS rank,
           record_id, player_name, current_club, market_value_euro
    FROM cand
)
SELECT * FROM ranked WHERE rank <= 10
