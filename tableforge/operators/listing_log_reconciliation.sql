-- For every start of a current load, the log's state at that time; then listings and logged players by club and name.
WITH w AS (
    SELECT string_agg(chr(c), '') AS ws FROM (SELECT unnest([9,10,11,12,13,32,133,160,5760,8192,8193,8194,8195,8196,8197,8198,8199,8200,8201,8202,8232,8233,8239,8287,12288]) AS c)
), newest AS (
    SELECT league, season, arg_max(load_id, (load_started_at, load_id)) AS load_id FROM transfer_listings GROUP BY ALL
), l AS (
    SELECT t.*, nfc_normalize(trim(current_club, ws)) AS club, nfc_normalize(trim(player_name, ws)) AS player
    FROM transfer_listings t, w WHERE load_id IN (SELECT load_id FROM newest)
), states AS (
    SELECT m.load_started_at, c.*, nfc_normalize(trim(current_club, ws)) AS club, nfc_normalize(trim(player_name, ws)) AS player
    FROM (SELECT DISTINCT load_started_at FROM l) m JOIN (SELECT DISTINCT * FROM listing_changes) c ON c.changed_at <= m.load_started_at, w
    QUALIFY row_number() OVER (PARTITION BY m.load_started_at, player_id ORDER BY lsn DESC, change_id DESC) = 1
), met AS (
    SELECT l.record_id, s.player_id, list_filter([
        CASE WHEN l.position IS DISTINCT FROM s.position THEN 'position' END,
        CASE WHEN l.age IS DISTINCT FROM s.age THEN 'age' END,
        CASE WHEN l.nation IS DISTINCT FROM s.nation THEN 'nation' END,
        CASE WHEN l.market_value_euro IS DISTINCT FROM s.market_value_euro THEN 'market_value_euro' END,
        CASE WHEN l.contract_end_date IS DISTINCT FROM s.contract_end_date THEN 'contract_end_date' END,
        CASE WHEN l.transfer_status IS DISTINCT FROM s.transfer_status THEN 'transfer_status' END], lambda x: x IS NOT NULL) AS differences
    FROM l LEFT JOIN states s ON s.load_started_at = l.load_started_at AND s.op <> 'd' AND s.club = l.club AND s.player = l.player
)
SELECT record_id, count(player_id) AS candidates, CASE WHEN count(player_id) = 1 THEN min(player_id) END AS player_id,
       CASE WHEN count(player_id) = 1 THEN min(differences) END AS differences
FROM met GROUP BY record_id
