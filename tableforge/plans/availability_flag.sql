-- Availability flag per listing record: true only for exactly 'available'.
SELECT record_id, transfer_status, coalesce(transfer_status = 'available', false) AS is_available
FROM transfer_listings
