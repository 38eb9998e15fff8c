"""Load plans that ingest raw files into bronze, silver and typed tables."""

from nestlake.plans.direct import direct_section_load
from nestlake.plans.typed_balls import ball_csv_typed_load

__all__ = [
    "ball_csv_typed_load",
    "direct_section_load",
]
