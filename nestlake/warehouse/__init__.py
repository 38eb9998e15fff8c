"""Warehouse tables at their natural grain: one row per match, delivery, wicket or person."""

from nestlake.warehouse.consolidation import delivery_consolidation
from nestlake.warehouse.deliveries import silver_deliveries, silver_season_read
from nestlake.warehouse.lineups import match_lineups, player_team_spells
from nestlake.warehouse.match_table import match_dimension
from nestlake.warehouse.people import match_officials, people_register
from nestlake.warehouse.replacements import player_replacements
from nestlake.warehouse.star import gold_star_load
from nestlake.warehouse.wickets import wicket_facts

__all__ = [
    "delivery_consolidation",
    "gold_star_load",
    "match_dimension",
    "match_lineups",
    "match_officials",
    "people_register",
    "player_replacements",
    "player_team_spells",
    "silver_deliveries",
    "silver_season_read",
    "wicket_facts",
]
