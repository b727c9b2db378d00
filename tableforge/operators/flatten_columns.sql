-- Every struct flattened to parent_child columns.
SELECT key.league AS key_league, key.season AS key_season, key.team AS key_team, key.player AS key_player,
       nation, pos, age, born,
       playing_time.mp AS playing_time_mp, playing_time.starts AS playing_time_starts,
       playing_time.mins AS playing_time_mins, playing_time.nineties AS playing_time_nineties,
       performance.gls AS performance_gls, performance.ast AS performance_ast,
       performance.g_plus_a AS performance_g_plus_a, performance.g_minus_pk AS performance_g_minus_pk,
       performance.pk AS performance_pk, performance.pkatt AS performance_pkatt,
       performance.crdy AS performance_crdy, performance.crdr AS performance_crdr,
       expected.xg AS expected_xg, expected.npxg AS expected_npxg, expected.xag AS expected_xag,
       expected.npxg_plus_xag AS expected_npxg_plus_xag,
       progression.prgc AS progression_prgc, progression.prgp AS progression_prgp, progression.prgr AS progression_prgr,
       per_90.gls AS per_90_gls, per_90.ast AS per_90_ast, per_90.g_plus_a AS per_90_g_plus_a,
       per_90.g_minus_pk AS per_90_g_minus_pk, per_90.g_plus_a_minus_pk AS per_90_g_plus_a_minus_pk,
       per_90.xg AS per_90_xg, per_90.xag AS per_90_xag, per_90.xg_plus_xag AS per_90_xg_plus_xag,
       per_90.npxg AS per_90_npxg, per_90.npxg_plus_xag AS per_90_npxg_plus_xag, fetched_at
FROM player_stats
