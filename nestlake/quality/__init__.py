"""Pre-load data quality checks, profiling and cross-source reconciliation."""

from nestlake.quality.csv_checks import ball_csv_profile, csv_json_reconcile
from nestlake.quality.duplicates import approx_near_duplicate_matches, duplicate_matches
from nestlake.quality.fields import json_schema_census, json_schema_drift
from nestlake.quality.files import file_listing, match_file_scan
from nestlake.quality.sampling import season_match_sample
from nestlake.quality.scores import feed_archive_reconcile, match_result_audit
from nestlake.quality.validation import match_validation

__all__ = [
    "approx_near_duplicate_matches",
    "ball_csv_profile",
    "csv_json_reconcile",
    "duplicate_matches",
    "feed_archive_reconcile",
    "file_listing",
    "json_schema_census",
    "json_schema_drift",
    "match_file_scan",
    "match_result_audit",
    "match_validation",
    "season_match_sample",
]
