-- Per league, season and stripped, NFC-composed club of the current listings: counts and value.
WITH loads AS (
    SELECT DISTINCT load_id, league, season, load_started_at FROM transfer_listings
), newest AS (
    SELECT league, season, arg_max(load_id, (load_started_at, load_id)) AS load_id FROM loads GROUP BY league, season
)
SELECT league, season, nfc_normalize(trim(current_club, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS club, count(*) AS listings,
       count(*) FILTER (WHERE transfer_status = 'available') AS available,
       CAST(sum(market_value_euro) AS BIGINT) AS total_value, max(market_value_euro) AS max_value
FROM transfer_listings WHERE load_id IN (SELECT load_id FROM newest)
GROUP BY ALL
