-- What turns the market of 1 January 2025 into that of 1 February.
WITH old AS (
    SELECT * FROM listing_changes WHERE changed_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY lsn DESC, change_id DESC) = 1
), new AS (
    SELECT * FROM listing_changes WHERE changed_at <= TIMESTAMPTZ '2025-02-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY lsn DESC, change_id DESC) = 1
), beside AS (
    SELECT player_id, CASE WHEN o.player_id IS NULL THEN 'insert' WHEN n.player_id IS NULL THEN 'delete' ELSE 'update' END AS action,
           list_filter([
               CASE WHEN o.current_club IS DISTINCT FROM n.current_club THEN 'current_club' END, CASE WHEN o.player_name IS DISTINCT FROM n.player_name THEN 'player_name' END,
               CASE WHEN o.position IS DISTINCT FROM n.position THEN 'position' END, CASE WHEN o.age IS DISTINCT FROM n.age THEN 'age' END,
               CASE WHEN o.nation IS DISTINCT FROM n.nation THEN 'nation' END, CASE WHEN o.market_value_euro IS DISTINCT FROM n.market_value_euro THEN 'market_value_euro' END,
               CASE WHEN o.contract_end_date IS DISTINCT FROM n.contract_end_date THEN 'contract_end_date' END,
               CASE WHEN o.transfer_status IS DISTINCT FROM n.transfer_status THEN 'transfer_status' END], lambda x: x IS NOT NULL) AS changed,
           n.current_club, n.player_name, n.position, n.age, n.nation, n.market_value_euro, n.contract_end_date, n.transfer_status
    FROM (SELECT * FROM old WHERE op <> 'd') o FULL JOIN (SELECT * FROM new WHERE op <> 'd') n USING (player_id)
)
SELECT * REPLACE (CASE WHEN action = 'update' THEN changed END AS changed) FROM beside WHERE action <> 'update' OR len(changed) > 0
