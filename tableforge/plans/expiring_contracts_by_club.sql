-- Per stripped, NFC-composed club of the current listings: contract status counts at 2025-01-01.
WITH loads AS (
    SELECT DISTINCT load_id, league, season, load_started_at FROM transfer_listings
), newest AS (
    SELECT league, season, arg_max(load_id, (load_started_at, load_id)) AS load_id FROM loads GROUP BY league, season
), cur AS (
    SELECT nfc_normalize(trim(current_club, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS club,
           CASE WHEN contract_end_date <= DATE '2025-07-01' THEN 'Urgent' WHEN contract_end_date <= DATE '2026-01-01'
                THEN 'Watch List' ELSE 'Long Term' END AS st,
           coalesce(transfer_status = 'available', false) AS av
    FROM transfer_listings WHERE load_id IN (SELECT load_id FROM newest)
)
SELECT club, count(*) AS listings, count(*) FILTER (WHERE st = 'Urgent') AS urgent,
       count(*) FILTER (WHERE st = 'Watch List') AS watch_list, count(*) FILTER (WHERE st = 'Long Term') AS long_term,
       count(*) FILTER (WHERE st = 'Urgent' AND av) AS urgent_available
FROM cur GROUP BY club
