-- Each load up to the first hour without a new chunk, and what came after it.
WITH chunk AS (
    SELECT league, season, load_id, chunk_no, min(loaded_at) AS arrived FROM transfer_listings GROUP BY ALL
), spaced AS (
    SELECT *, coalesce(arrived - lag(arrived) OVER (PARTITION BY league, season, load_id ORDER BY arrived, chunk_no) > INTERVAL 1 HOUR, false) AS pause FROM chunk
), split AS (
    SELECT *, bool_or(pause) OVER (PARTITION BY league, season, load_id ORDER BY arrived, chunk_no ROWS UNBOUNDED PRECEDING) AS late FROM spaced
), record AS (
    SELECT DISTINCT league, season, load_id, chunk_no, current_club, player_name, position, age, nation, id, market_value_euro, contract_end_date, transfer_status
    FROM transfer_listings
), sized AS (
    SELECT league, season, load_id, chunk_no, count(*) AS n FROM record GROUP BY ALL
)
SELECT league, season, load_id, max(arrived) FILTER (NOT late) + INTERVAL 1 HOUR AS released_at, count(*) FILTER (NOT late) AS chunks,
       CAST(sum(n) FILTER (NOT late) AS BIGINT) AS records,
       CAST(max(chunk_no) FILTER (NOT late) + 1 - count(*) FILTER (NOT late) AS BIGINT) AS missing, count(*) FILTER (late) AS stragglers
FROM split JOIN sized USING (league, season, load_id, chunk_no) GROUP BY ALL
