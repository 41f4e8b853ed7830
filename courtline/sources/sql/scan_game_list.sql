SELECT src_seq, league_id, game_id, team_id, game_date, score, is_home, is_away FROM $typed_listings WHERE is_current
