-- The analysis table must hold more than one row.
SELECT count(*) AS row_count, CAST(1 AS BIGINT) AS threshold, count(*) > 1 AS passed FROM transfer_listings
