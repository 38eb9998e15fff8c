"""Rating, network and forecasting models built from match data."""

from nestlake.models.expected_runs import expected_runs_table
from nestlake.models.forecasts import chase_win_probability, first_innings_forecast
from nestlake.models.networks import (
    player_dismissal_rank,
    teammate_components,
    teammate_distances,
)
from nestlake.models.player_factors import (
    matchup_runs_forecast,
    player_adjusted_ratings,
)
from nestlake.models.styles import batter_style_clusters
from nestlake.models.team_ratings import team_elo_ratings

__all__ = [
    "batter_style_clusters",
    "chase_win_probability",
    "expected_runs_table",
    "first_innings_forecast",
    "matchup_runs_forecast",
    "player_adjusted_ratings",
    "player_dismissal_rank",
    "team_elo_ratings",
    "teammate_components",
    "teammate_distances",
]
