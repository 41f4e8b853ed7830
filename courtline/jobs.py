"""Job registry. Each job takes a SparkSession and a data directory, and returns a DataFrame."""

from courtline.ingest.organizing import organize_store
from courtline.ingest.publishing import publish_season_folders
from courtline.ingest.recovery import recover_box_scores
from courtline.ingest.repairs import apply_stat_corrections, remove_reloaded_stats
from courtline.model.diagnostics import (
    auc_confidence_interval,
    mean_reversion_baseline,
    model_calibration,
)
from courtline.model.drift import feature_drift
from courtline.model.experiments import (
    nonlinear_over_under,
    per_team_models,
    points_regression,
    train_with_opponent_defense,
    tune_over_under,
    walk_forward_backtest,
)
from courtline.model.features import label_balance, model_features, player_game_extract
from courtline.model.periods import chronological_split
from courtline.plans.saved_sql import run_saved_sql
from courtline.quality.audits import (
    missing_box_scores,
    namesake_audit,
    parse_minutes,
    reconcile_scores,
)
from courtline.quality.constraints import check_constraints
from courtline.ratings.adjusted import (
    adjusted_team_ratings,
    opponent_adjusted_scoring,
    schedule_components,
)
from courtline.ratings.elo import team_elo_ratings
from courtline.ratings.styles import player_archetypes, similar_players
from courtline.reports.activity import approx_active_players
from courtline.reports.box_lines import (
    matchup_log,
    player_team_stints,
    searched_matchup_log,
    true_home_away_splits,
)
from courtline.reports.dashboard import (
    find_player,
    player_form_cards,
    player_form_summary,
    player_game_log,
    player_list,
    player_timeline,
    scoring_series,
)
from courtline.reports.fatigue import minutes_workload, rest_curve
from courtline.reports.flagship import (
    home_away_splits,
    hot_cold_players,
    rest_days_effect,
)
from courtline.reports.league import (
    approx_stat_quantiles,
    per_36_percentiles,
    scoring_rollup,
    season_leaders,
)
from courtline.reports.opponents import opponent_defense, player_vs_opponent
from courtline.reports.teammates import teammate_absence_effect
from courtline.reports.teams import team_form, team_rest_matchups, team_standings
from courtline.reports.trends import (
    daily_form_leaders,
    form_spells,
    prop_hit_rates,
    weighted_form,
)
from courtline.sources.box_scores import scan_box_scores
from courtline.sources.game_list import scan_game_list
from courtline.sources.store import create_schema
from courtline.streaming.loading import stream_load_player_lines, stream_pair_games
from courtline.streaming.monitors import stream_box_score_delay, stream_feed_monitor
from courtline.streaming.players import (
    stream_corrected_averages,
    stream_player_form,
    stream_score_over_under,
)

__all__ = [name for name in list(globals()) if not name.startswith("_")]
