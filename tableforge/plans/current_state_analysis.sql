-- Current listing state classified at 2025-01-01.
WITH s AS (
    SELECT player_id, arg_max(c, (c.lsn, c.change_id)) AS c
    FROM (SELECT player_id, struct_pack(op, lsn, change_id, current_club, player_name, position, age,
                 market_value_euro, contract_end_date, transfer_status) AS c FROM listing_changes)
    GROUP BY player_id
)
SELECT player_id, c.player_name, c.current_club, c.position, c.market_value_euro, c.contract_end_date, c.age,
       c.transfer_status,
       CASE WHEN c.market_value_euro >= 20000000 THEN 'Premium' WHEN c.market_value_euro >= 10000000 THEN 'High Value'
            WHEN c.market_value_euro >= 5000000 THEN 'Mid Range' ELSE 'Development' END AS value_tier,
       CASE WHEN c.contract_end_date <= DATE '2025-07-01' THEN 'Urgent' WHEN c.contract_end_date <= DATE '2026-01-01'
            THEN 'Watch List' ELSE 'Long Term' END AS contract_status,
       coalesce(c.transfer_status = 'available', false) AS is_available
FROM s WHERE c.op <> 'd'
