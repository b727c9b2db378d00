-- Contract status per listing record at 2025-01-01.
SELECT record_id, CAST(contract_end_date AS DATE) AS contract_end_date,
    CASE WHEN contract_end_date <= CAST(DATE '2025-01-01' + INTERVAL 6 MONTH AS DATE) THEN 'Urgent'
         WHEN contract_end_date <= CAST(DATE '2025-01-01' + INTERVAL 12 MONTH AS DATE) THEN 'Watch List'
         ELSE 'Long Term' END AS contract_status
FROM transfer_listings
