-- What each daily batch of captured changes does to the table of current listings.
WITH newest AS (
    SELECT player_id, CAST(captured_at AT TIME ZONE 'UTC' AS DATE) AS day,
           max(struct_pack(lsn, change_id, op)) AS c, count(DISTINCT change_id) AS changes
    FROM listing_changes GROUP BY ALL
), beside AS (
    SELECT day, changes, c, max(c) OVER (PARTITION BY player_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old
    FROM newest
), flagged AS (
    SELECT day, changes, old IS NULL OR c > old AS wins, c.op <> 'd' AS live, coalesce(old.op <> 'd', false) AS was
    FROM beside
), days AS (
    SELECT day AS batch_date, CAST(sum(changes) AS BIGINT) AS changes,
           count(*) FILTER (wins AND live AND NOT was) AS inserted, count(*) FILTER (wins AND live AND was) AS updated,
           count(*) FILTER (wins AND NOT live AND was) AS deleted,
           count(*) FILTER (NOT wins OR NOT live AND NOT was) AS unchanged
    FROM flagged GROUP BY day
)
SELECT *, CAST(sum(inserted - deleted) OVER (ORDER BY batch_date) AS BIGINT) AS listings FROM days
