-- Years part of the age text, leniently parsed.
WITH t AS (
    SELECT league, season, team, player, age AS age_text,
           trim(CASE WHEN strpos(age, '-') > 0 THEN substr(age, 1, strpos(age, '-') - 1) ELSE age END, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS y
    FROM player_stats_flat
)
SELECT league, season, team, player, age_text,
       CASE WHEN regexp_full_match(y, '[0-9]+') THEN TRY_CAST(y AS BIGINT) END AS age,
       age_text IS NOT NULL AND (CASE WHEN regexp_full_match(y, '[0-9]+') THEN TRY_CAST(y AS BIGINT) END) IS NULL AS parse_failed
FROM t
