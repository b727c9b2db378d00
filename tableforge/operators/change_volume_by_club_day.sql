-- Distinct changes and players per UTC commit day, stripped club and operation.
SELECT CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS day,
       CASE WHEN op <> 'd' THEN trim(current_club, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) END AS club,
       op, count(DISTINCT change_id) AS changes, count(DISTINCT player_id) AS players
FROM listing_changes GROUP BY ALL
