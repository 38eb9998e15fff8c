"""Resolve live scoring messages to the latest version of each ball."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestlake.operators.latest import latest_per_key

INNINGS_KEY = ("match_id", "innings_no")
BALL_KEY = (*INNINGS_KEY, "over_no", "ball_no")


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the highest-revision message for each ball, breaking ties by latest ``sent_at``, then ``event_id``."""
    return latest_per_key(messages, BALL_KEY, ["revision", "sent_at", "event_id"])


def is_voided() -> Column:
    return F.col("voided").eqNullSafe(True)
