-- Ids that are not PLY followed by exactly eight ASCII digits.
SELECT record_id, id FROM transfer_listings WHERE id IS NOT NULL AND NOT regexp_full_match(id, 'PLY[0-9]{8}')
