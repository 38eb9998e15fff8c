"""Structured Streaming jobs over the live ball feed and the landing directory."""

from nestlake.streaming.alerts import stream_wicket_pairs
from nestlake.streaming.balls import stream_ball_upsert, stream_live_score
from nestlake.streaming.enrichment import stream_feed_enrich
from nestlake.streaming.event_time import stream_play_sessions, stream_team_run_windows
from nestlake.streaming.ingest import stream_match_ingest

__all__ = [
    "stream_ball_upsert",
    "stream_feed_enrich",
    "stream_live_score",
    "stream_match_ingest",
    "stream_play_sessions",
    "stream_team_run_windows",
    "stream_wicket_pairs",
]
