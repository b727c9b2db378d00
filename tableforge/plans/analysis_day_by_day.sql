-- Every day's current listings by contract status, and how many were loaded or changed status that day.
WITH loads AS (
    SELECT league, season, load_id, min(load_started_at) AS started, CAST(min(load_started_at) AT TIME ZONE 'UTC' AS DATE) AS start_day
    FROM transfer_listings GROUP BY ALL
), days AS (
    SELECT CAST(d AS DATE) AS day FROM (SELECT unnest(generate_series(min(start_day), max(start_day), INTERVAL 1 DAY)) AS d FROM loads)
), live AS (
    SELECT day, league, season, arg_max(load_id, (started, load_id)) AS load_id FROM days JOIN loads ON start_day <= day GROUP BY ALL
), spans AS (
    SELECT league, season, load_id, min(day) AS first_day, max(day) AS last_day FROM live GROUP BY ALL
), kinds AS (
    SELECT league, season, load_id, contract_end_date AS ends, count(*) AS n FROM transfer_listings GROUP BY ALL
), classified AS (
    SELECT day, first_day, n, CASE WHEN ends <= day + INTERVAL 6 MONTH THEN 'u' WHEN ends <= day + INTERVAL 12 MONTH THEN 'w' ELSE 'l' END AS now,
           CASE WHEN ends <= day - 1 + INTERVAL 6 MONTH THEN 'u' WHEN ends <= day - 1 + INTERVAL 12 MONTH THEN 'w' ELSE 'l' END AS before
    FROM kinds JOIN spans USING (league, season, load_id) JOIN days ON day BETWEEN first_day AND last_day
)
SELECT day, CAST(sum(n) AS BIGINT) AS listings, CAST(coalesce(sum(n) FILTER (day = first_day), 0) AS BIGINT) AS loaded,
       CAST(coalesce(sum(n) FILTER (now = 'u'), 0) AS BIGINT) AS urgent, CAST(coalesce(sum(n) FILTER (now = 'w'), 0) AS BIGINT) AS watch_list,
       CAST(coalesce(sum(n) FILTER (now = 'l'), 0) AS BIGINT) AS long_term,
       CAST(coalesce(sum(n) FILTER (day > first_day AND now <> before), 0) AS BIGINT) AS moved
FROM classified GROUP BY day
