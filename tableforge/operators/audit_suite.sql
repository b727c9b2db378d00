-- All six audits of the analysis table at 2025-01-01.
WITH a AS (SELECT * FROM transfer_listings), v AS (
    SELECT 'not_null' AS audit, count(*) FILTER (WHERE player_name IS NULL OR current_club IS NULL OR position IS NULL
        OR market_value_euro IS NULL OR contract_end_date IS NULL OR age IS NULL OR transfer_status IS NULL) AS violations FROM a
    UNION ALL SELECT 'number_of_rows', count(*) FROM a
    UNION ALL SELECT 'assert_valid_market_values', count(*) FILTER (WHERE market_value_euro < 1000000 OR market_value_euro > 100000000) FROM a
    UNION ALL SELECT 'assert_valid_age_range', count(*) FILTER (WHERE age < 15 OR age > 100) FROM a
    UNION ALL SELECT 'assert_valid_contract_dates', count(*) FILTER (WHERE contract_end_date < DATE '2025-01-01') FROM a
    UNION ALL SELECT 'assert_valid_transfer_status', count(*) FILTER (WHERE transfer_status NOT IN ('available', 'unavailable')) FROM a
)
SELECT audit, CAST(violations AS BIGINT) AS violations,
       CASE WHEN audit = 'number_of_rows' THEN violations > 1 ELSE violations = 0 END AS passed
FROM v
