-- The seven carried listing columns with the contract end as a date.
SELECT player_name, current_club, position, market_value_euro,
       CAST(contract_end_date AS DATE) AS contract_end_date, age, transfer_status
FROM transfer_listings
