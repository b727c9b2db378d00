-- One row per load: records, chunks, largest chunk and landing times.
WITH per_chunk AS (
    SELECT load_id, chunk_no, count(*) AS n FROM transfer_listings GROUP BY ALL
)
SELECT t.load_id, any_value(league) AS league, any_value(season) AS season, any_value(load_started_at) AS load_started_at,
       count(*) AS records, count(DISTINCT t.chunk_no) AS chunks,
       (SELECT max(n) FROM per_chunk p WHERE p.load_id = t.load_id) AS largest_chunk,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM transfer_listings t GROUP BY t.load_id
