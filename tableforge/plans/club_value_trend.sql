-- Per league, season, stripped and NFC-composed club and load: listings, available listings and listed value, retried deliveries once.
WITH d AS (
    SELECT DISTINCT league, season, load_id, load_started_at, chunk_no, current_club, player_name, position, age,
           nation, id, market_value_euro, contract_end_date, transfer_status
    FROM transfer_listings
)
SELECT league, season,
       nfc_normalize(trim(current_club, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS club,
       load_id, load_started_at, count(*) AS listings,
       count(*) FILTER (WHERE transfer_status = 'available') AS available,
       CAST(sum(market_value_euro) AS BIGINT) AS total_value
FROM d GROUP BY ALL
