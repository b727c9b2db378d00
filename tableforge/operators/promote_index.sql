-- Key fields promoted to leading columns.
SELECT key.league AS league, key.season AS season, key.team AS team, key.player AS player, * EXCLUDE (key)
FROM player_stats
