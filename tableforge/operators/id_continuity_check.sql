-- Per load: whether ids are the gap-free sequence PLY00000001..PLY<N>.
WITH t AS (
    SELECT load_id, id, regexp_full_match(id, 'PLY[0-9]{8}') AS wf FROM transfer_listings
), ids AS (
    SELECT load_id, id, CAST(substr(id, 4) AS BIGINT) AS num, count(*) AS n FROM t WHERE wf GROUP BY ALL
), per_load AS (
    SELECT load_id, count(*) AS records, count(*) FILTER (WHERE coalesce(wf, false)) AS well_formed FROM t GROUP BY ALL
), id_stats AS (
    SELECT load_id, count(*) AS distinct_ids, max(num) AS max_number,
           count(*) FILTER (WHERE num >= 1) AS in_range, count(*) FILTER (WHERE n > 1) AS repeated
    FROM ids GROUP BY ALL
)
SELECT p.load_id, p.records, p.well_formed, coalesce(s.distinct_ids, 0) AS distinct_ids, s.max_number,
       coalesce(s.max_number - s.in_range, 0) AS missing, coalesce(s.repeated, 0) AS repeated,
       coalesce(coalesce(s.max_number - s.in_range, 0) = 0 AND s.distinct_ids = s.max_number, false) AS gap_free
FROM per_load p LEFT JOIN id_stats s USING (load_id)
