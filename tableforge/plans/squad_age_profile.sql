-- Per stripped, NFC-composed club of the current listings: listings, age bands, unknown ages and the lower median age.
WITH loads AS (
    SELECT DISTINCT load_id, league, season, load_started_at FROM transfer_listings
), newest AS (
    SELECT league, season, arg_max(load_id, (load_started_at, load_id)) AS load_id FROM loads GROUP BY league, season
), cur AS (
    SELECT nfc_normalize(trim(current_club, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS club,
           age
    FROM transfer_listings WHERE load_id IN (SELECT load_id FROM newest)
)
SELECT club, count(*) AS listings,
       count(*) FILTER (WHERE age <= 20) AS under_21,
       count(*) FILTER (WHERE age BETWEEN 21 AND 25) AS age_21_25,
       count(*) FILTER (WHERE age BETWEEN 26 AND 29) AS age_26_29,
       count(*) FILTER (WHERE age >= 30) AS age_30_plus,
       count(*) FILTER (WHERE age IS NULL) AS unknown_age,
       quantile_disc(age, 0.5) AS median_age
FROM cur GROUP BY club
