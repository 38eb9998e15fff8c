"""Career statistics parsed from previously fetched HTML pages. No network access is required."""

from nestlake.careers.links import page_link_grid
from nestlake.careers.lists import (
    career_batting_clean,
    career_bowling_clean,
    html_table_cells,
)
from nestlake.careers.matching import player_name_links, runs_by_nationality
from nestlake.careers.snapshots import career_snapshot_upsert

__all__ = [
    "career_batting_clean",
    "career_bowling_clean",
    "career_snapshot_upsert",
    "html_table_cells",
    "page_link_grid",
    "player_name_links",
    "runs_by_nationality",
]
