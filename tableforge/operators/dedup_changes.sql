-- One row per distinct change_id.
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY change_id) AS rn FROM listing_changes) WHERE rn = 1
