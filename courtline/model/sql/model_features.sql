SELECT *,
       sum(points) OVER last_ten / count(points) OVER last_ten AS rolling_10_avg,
       sum(points) OVER earlier / count(points) OVER earlier AS season_avg_so_far,
       ((team_id = home_team_id) IS TRUE)::INT AS is_home,
       (game_date - max(game_date) OVER last_ten)::INT AS days_rest,
       (days_rest = 1)::INT AS is_back_to_back,
       rolling_10_avg - season_avg_so_far AS hot_cold_diff,
       ((points > rolling_10_avg) IS TRUE)::INT AS target_over
FROM $player_game_extract
WINDOW last_ten AS (PARTITION BY player_id ORDER BY game_date, game_id, stat_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
       earlier AS (PARTITION BY player_id ORDER BY game_date, game_id, stat_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY count(points) OVER last_ten >= 3
