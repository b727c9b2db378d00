-- One row per listing and broken range rule.
SELECT record_id, 'age_range' AS rule, age AS value FROM transfer_listings WHERE age < 15 OR age > 100
UNION ALL
SELECT record_id, 'market_value_range', market_value_euro FROM transfer_listings
WHERE market_value_euro < 1000000 OR market_value_euro > 100000000
