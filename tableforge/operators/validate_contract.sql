-- Per load and contract rule: violations, and whether the load passes all six.
WITH r AS (SELECT load_id,
    (current_club IS NULL OR player_name IS NULL OR position IS NULL OR age IS NULL OR nation IS NULL OR id IS NULL
        OR market_value_euro IS NULL OR contract_end_date IS NULL OR transfer_status IS NULL) AS r_not_null,
    coalesce(NOT regexp_full_match(id, 'PLY[0-9]{8}'), false) AS r_id_pattern,
    coalesce(age < 15 OR age > 100, false) AS r_age_range,
    coalesce(market_value_euro < 1000000 OR market_value_euro > 100000000, false) AS r_market_value_range,
    coalesce(contract_end_date < CAST(load_started_at AT TIME ZONE 'UTC' AS DATE) + 30
          OR contract_end_date > CAST(load_started_at AT TIME ZONE 'UTC' AS DATE) + 730, false) AS r_contract_window,
    coalesce(transfer_status NOT IN ('available', 'unavailable'), false) AS r_transfer_status
FROM transfer_listings), c AS (
    SELECT load_id, count(*) FILTER (WHERE r_not_null) AS not_null, count(*) FILTER (WHERE r_id_pattern) AS id_pattern,
           count(*) FILTER (WHERE r_age_range) AS age_range, count(*) FILTER (WHERE r_market_value_range) AS market_value_range,
           count(*) FILTER (WHERE r_contract_window) AS contract_window, count(*) FILTER (WHERE r_transfer_status) AS transfer_status
    FROM r GROUP BY load_id
), u AS (UNPIVOT c ON not_null, id_pattern, age_range, market_value_range, contract_window, transfer_status INTO NAME rule VALUE violations)
SELECT load_id, rule, CAST(violations AS BIGINT) AS violations, sum(violations) OVER (PARTITION BY load_id) = 0 AS passed FROM u
