"""Upserts, revision history and diffs for matches that arrive in multiple revisions."""

from nestlake.revisions.archive import match_upsert, season_refresh
from nestlake.revisions.diff import match_revision_diff
from nestlake.revisions.history import match_revision_history

__all__ = [
    "match_revision_diff",
    "match_revision_history",
    "match_upsert",
    "season_refresh",
]
