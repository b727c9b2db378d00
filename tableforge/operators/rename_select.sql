-- The five listing attributes of flat statistics.
SELECT team AS current_club, player AS player_name, pos AS position, age, nation FROM player_stats_flat
