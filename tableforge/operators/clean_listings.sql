-- Rows breaking no contract rule.
WITH r AS (SELECT *,
    (current_club IS NULL OR player_name IS NULL OR position IS NULL OR age IS NULL OR nation IS NULL OR id IS NULL
        OR market_value_euro IS NULL OR contract_end_date IS NULL OR transfer_status IS NULL) AS r_not_null,
    coalesce(NOT regexp_full_match(id, 'PLY[0-9]{8}'), false) AS r_id_pattern,
    coalesce(age < 15 OR age > 100, false) AS r_age_range,
    coalesce(market_value_euro < 1000000 OR market_value_euro > 100000000, false) AS r_market_value_range,
    coalesce(contract_end_date < CAST(load_started_at AT TIME ZONE 'UTC' AS DATE) + 30
          OR contract_end_date > CAST(load_started_at AT TIME ZONE 'UTC' AS DATE) + 730, false) AS r_contract_window,
    coalesce(transfer_status NOT IN ('available', 'unavailable'), false) AS r_transfer_status
FROM transfer_listings)
SELECT * EXCLUDE (r_not_null, r_id_pattern, r_age_range, r_market_value_range, r_contract_window, r_transfer_status)
FROM r WHERE NOT (r_not_null OR r_id_pattern OR r_age_range OR r_market_value_range OR r_contract_window OR r_transfer_status)
