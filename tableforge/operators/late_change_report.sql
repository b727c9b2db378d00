-- Changes captured more than an hour after their commit.
SELECT DISTINCT change_id, player_id, changed_at, captured_at,
       CAST(floor((epoch_us(captured_at) - epoch_us(changed_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM listing_changes WHERE epoch_us(captured_at) - epoch_us(changed_at) > CAST(3600 AS BIGINT) * 1000000
