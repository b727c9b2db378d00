-- Multiset difference of the analysis at 2025-01-01 (expected) and 2025-03-01 (actual).
WITH a AS (
    SELECT player_name, current_club, position, market_value_euro, CAST(contract_end_date AS DATE) AS contract_end_date,
        age, transfer_status,
        CASE WHEN market_value_euro >= 20000000 THEN 'Premium' WHEN market_value_euro >= 10000000 THEN 'High Value'
             WHEN market_value_euro >= 5000000 THEN 'Mid Range' ELSE 'Development' END AS value_tier,
        contract_end_date AS d, coalesce(transfer_status = 'available', false) AS is_available
    FROM transfer_listings
), tagged AS (
    SELECT * EXCLUDE (d), CASE WHEN d <= DATE '2025-07-01' THEN 'Urgent' WHEN d <= DATE '2026-01-01' THEN 'Watch List'
        ELSE 'Long Term' END AS contract_status, 1 AS w FROM a
    UNION ALL
    SELECT * EXCLUDE (d), CASE WHEN d <= DATE '2025-09-01' THEN 'Urgent' WHEN d <= DATE '2026-03-01' THEN 'Watch List'
        ELSE 'Long Term' END AS contract_status, -1 AS w FROM a
), net AS (
    SELECT player_name, current_club, position, market_value_euro, contract_end_date, age, transfer_status,
           value_tier, contract_status, is_available, sum(w) AS n
    FROM tagged GROUP BY ALL HAVING sum(w) <> 0
)
SELECT CASE WHEN n > 0 THEN 'missing' ELSE 'unexpected' END AS side, player_name, current_club, position,
       market_value_euro, contract_end_date, age, transfer_status, value_tier, contract_status, is_available,
       CAST(abs(n) AS BIGINT) AS copies
FROM net
