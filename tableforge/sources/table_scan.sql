-- The stored listings, whole.
SELECT * FROM transfer_listings
