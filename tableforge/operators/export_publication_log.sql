-- Exports in order of completion, each compared with the passing exports completed before it.
WITH parsed AS (
    SELECT *, trim(split_part(age, '-', 1), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||' ') AS years FROM season_exports
), e AS (
    SELECT league, season, export_id, min(export_started_at) AS started_at, max(landed_at) AS completed_at, count(*) AS rows,
           count(*) FILTER (pos IS NULL OR nation IS NULL OR years IS NULL OR NOT regexp_full_match(years, '[0-9]+')) AS not_null,
           count(*) FILTER (TRY_CAST(years AS BIGINT) NOT BETWEEN 15 AND 100) AS age_range
    FROM parsed GROUP BY ALL
), live AS (
    SELECT a.league, a.season, a.export_id, arg_max(b.export_id, (b.started_at, b.export_id)) AS live_export_id
    FROM e a JOIN e b ON a.league = b.league AND a.season = b.season AND b.not_null + b.age_range = 0
         AND (b.completed_at, b.started_at, b.export_id) <= (a.completed_at, a.started_at, a.export_id)
    GROUP BY ALL
)
SELECT e.*, CASE WHEN not_null + age_range > 0 THEN 'rejected' WHEN live_export_id = export_id THEN 'published' ELSE 'superseded' END AS outcome,
       live_export_id
FROM e LEFT JOIN live USING (league, season, export_id)
