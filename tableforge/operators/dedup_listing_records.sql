-- Retried deliveries removed: earliest delivery per load, chunk and listing values.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY load_id, chunk_no, current_club, player_name, position, age, nation, id,
                     market_value_euro, contract_end_date, transfer_status
        ORDER BY loaded_at, record_id) AS rn
    FROM transfer_listings
) WHERE rn = 1
