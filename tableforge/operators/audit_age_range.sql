-- Analysis rows aged outside 15..100.
WITH analysis AS (
    SELECT player_name, current_club, position, market_value_euro,
        CAST(contract_end_date AS DATE) AS contract_end_date, age, transfer_status,
        CASE WHEN market_value_euro >= 20000000 THEN 'Premium'
             WHEN market_value_euro >= 10000000 THEN 'High Value'
             WHEN market_value_euro >= 5000000 THEN 'Mid Range'
             ELSE 'Development' END AS value_tier,
        CASE WHEN contract_end_date <= CAST(DATE '2025-01-01' + INTERVAL 6 MONTH AS DATE) THEN 'Urgent'
             WHEN contract_end_date <= CAST(DATE '2025-01-01' + INTERVAL 12 MONTH AS DATE) THEN 'Watch List'
             ELSE 'Long Term' END AS contract_status,
        coalesce(transfer_status = 'available', false) AS is_available
    FROM transfer_listings
)
SELECT * FROM analysis WHERE age < 15 OR age > 100
