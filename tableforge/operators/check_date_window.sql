-- Contract ends outside 30..730 days after the UTC load day.
SELECT record_id, CAST(load_started_at AT TIME ZONE 'UTC' AS DATE) AS load_day, contract_end_date,
       CAST(contract_end_date - CAST(load_started_at AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS days
FROM transfer_listings
WHERE contract_end_date IS NOT NULL
  AND (contract_end_date - CAST(load_started_at AT TIME ZONE 'UTC' AS DATE) < 30
    OR contract_end_date - CAST(load_started_at AT TIME ZONE 'UTC' AS DATE) > 730)
