-- Exports published by 1 March 2025, when each was replaced, and whether that was at least seven days earlier.
WITH e AS (
    SELECT league, season, export_id, min(export_started_at) AS started_at, max(landed_at) AS completed_at, count(*) AS rows,
           bool_or(pos IS NULL OR nation IS NULL OR team IS NULL OR player IS NULL OR NOT regexp_full_match(trim(coalesce(age, '')), '\d+(-.*)?')
                   OR NOT coalesce(TRY_CAST(regexp_extract(age, '\d+') AS BIGINT) BETWEEN 15 AND 100, false)) AS broken
    FROM season_exports GROUP BY league, season, export_id
), seen AS (
    SELECT *, max((started_at, export_id)) FILTER (NOT broken) OVER (PARTITION BY league, season ORDER BY completed_at, started_at, export_id) AS live FROM e
), published AS (
    SELECT *, lead(completed_at) OVER (PARTITION BY league, season ORDER BY completed_at, started_at, export_id) AS replaced_at
    FROM seen WHERE NOT broken AND live = (started_at, export_id) AND completed_at <= TIMESTAMPTZ '2025-03-01 00:00:00+00'
)
SELECT league, season, export_id, rows, completed_at AS published_at, replaced_at,
       coalesce(replaced_at + INTERVAL 7 DAY <= TIMESTAMPTZ '2025-03-01 00:00:00+00', false) AS removed
FROM published
