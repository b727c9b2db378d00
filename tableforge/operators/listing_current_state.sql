-- Current state: after-image of each player's greatest-lsn change, deletes removed.
SELECT player_id, s.current_club, s.player_name, s.position, s.age, s.nation, s.market_value_euro,
       s.contract_end_date, s.transfer_status, s.changed_at, s.lsn
FROM (
    SELECT player_id, arg_max(c, (c.lsn, c.change_id)) AS s
    FROM (SELECT player_id, struct_pack(op, lsn, change_id, changed_at, current_club, player_name, position, age, nation,
                 market_value_euro, contract_end_date, transfer_status) AS c FROM listing_changes)
    GROUP BY player_id
) WHERE s.op <> 'd'
