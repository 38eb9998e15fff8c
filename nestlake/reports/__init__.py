"""Reports on innings, players, teams and seasons."""

from nestlake.reports.estimates import (
    approx_distinct_matchups,
    approx_frequent_strikers,
    approx_score_quantiles,
)
from nestlake.reports.fielding import fielding_records
from nestlake.reports.innings import (
    innings_totals,
    over_progression,
    partnerships,
    powerplay_scoring,
)
from nestlake.reports.players import (
    batter_bowler_matchups,
    batter_recent_form,
    career_batting_from_balls,
    career_bowling_from_balls,
)
from nestlake.reports.scorecards import (
    batting_scorecard,
    bowler_wicket_streaks,
    bowling_scorecard,
)
from nestlake.reports.seasons import (
    batting_totals,
    dismissal_pivot,
    extras_rollup,
    season_leaders,
)
from nestlake.reports.teams import (
    head_to_head,
    league_standings,
    team_run_milestones,
    team_winning_streaks,
    venue_toss_results,
)

__all__ = [
    "approx_distinct_matchups",
    "approx_frequent_strikers",
    "approx_score_quantiles",
    "batter_bowler_matchups",
    "batter_recent_form",
    "batting_scorecard",
    "batting_totals",
    "bowler_wicket_streaks",
    "bowling_scorecard",
    "career_batting_from_balls",
    "career_bowling_from_balls",
    "dismissal_pivot",
    "extras_rollup",
    "fielding_records",
    "head_to_head",
    "innings_totals",
    "league_standings",
    "over_progression",
    "partnerships",
    "powerplay_scoring",
    "season_leaders",
    "team_run_milestones",
    "team_winning_streaks",
    "venue_toss_results",
]
