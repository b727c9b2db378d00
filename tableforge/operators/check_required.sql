-- Rows with NULL required columns and which ones, in declared order.
SELECT record_id, list_filter([
    CASE WHEN current_club IS NULL THEN 'current_club' END, CASE WHEN player_name IS NULL THEN 'player_name' END,
    CASE WHEN position IS NULL THEN 'position' END, CASE WHEN age IS NULL THEN 'age' END,
    CASE WHEN nation IS NULL THEN 'nation' END, CASE WHEN id IS NULL THEN 'id' END,
    CASE WHEN market_value_euro IS NULL THEN 'market_value_euro' END,
    CASE WHEN contract_end_date IS NULL THEN 'contract_end_date' END,
    CASE WHEN transfer_status IS NULL THEN 'transfer_status' END], lambda x: x IS NOT NULL) AS null_columns
FROM transfer_listings
WHERE current_club IS NULL OR player_name IS NULL OR position IS NULL OR age IS NULL OR nation IS NULL OR id IS NULL
   OR market_value_euro IS NULL OR contract_end_date IS NULL OR transfer_status IS NULL
