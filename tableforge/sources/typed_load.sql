-- Listings with the declared columns converted.
SELECT record_id, load_id, load_started_at, loaded_at, CAST(chunk_no AS BIGINT) AS chunk_no, league, season,
       current_club, player_name, position, CAST(age AS BIGINT) AS age, nation, id,
       CAST(market_value_euro AS BIGINT) AS market_value_euro, CAST(contract_end_date AS DATE) AS contract_end_date,
       transfer_status
FROM transfer_listings
