-- Current listings (newest load per league and season) counted by tier, status and availability.
WITH loads AS (
    SELECT DISTINCT load_id, league, season, load_started_at FROM transfer_listings
), newest AS (
    SELECT league, season, arg_max(load_id, (load_started_at, load_id)) AS load_id FROM loads GROUP BY league, season
), cur AS (
    SELECT * FROM transfer_listings WHERE load_id IN (SELECT load_id FROM newest)
)
SELECT
    CASE WHEN market_value_euro >= 20000000 THEN 'Premium'
         WHEN market_value_euro >= 10000000 THEN 'High Value'
         WHEN market_value_euro >= 5000000 THEN 'Mid Range'
         ELSE 'Development' END AS value_tier,
    CASE WHEN contract_end_date <= CAST(DATE '2025-01-01' + INTERVAL 6 MONTH AS DATE) THEN 'Urgent'
         WHEN contract_end_date <= CAST(DATE '2025-01-01' + INTERVAL 12 MONTH AS DATE) THEN 'Watch List'
         ELSE 'Long Term' END AS contract_status,
    coalesce(transfer_status = 'available', false) AS is_available,
    count(*) AS listings,
    CAST(sum(market_value_euro) AS BIGINT) AS total_value
FROM cur GROUP BY ALL
