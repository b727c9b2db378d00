-- Market value tier per listing record.
SELECT record_id, market_value_euro,
    CASE WHEN market_value_euro >= 20000000 THEN 'Premium'
         WHEN market_value_euro >= 10000000 THEN 'High Value'
         WHEN market_value_euro >= 5000000 THEN 'Mid Range'
         ELSE 'Development' END AS value_tier
FROM transfer_listings
