"""Conversions between nested documents and flat tables."""

from nestlake.reshaping.flattening import (
    flatten_fanout_audit,
    flatten_leaf_values,
    flatten_nested_table,
)
from nestlake.reshaping.nesting import ball_rows_to_documents
from nestlake.reshaping.splitting import nested_table_split

__all__ = [
    "ball_rows_to_documents",
    "flatten_fanout_audit",
    "flatten_leaf_values",
    "flatten_nested_table",
    "nested_table_split",
]
