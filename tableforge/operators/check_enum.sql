-- Statuses other than the two allowed literals.
SELECT record_id, transfer_status FROM transfer_listings
WHERE transfer_status IS NOT NULL AND transfer_status NOT IN ('available', 'unavailable')
