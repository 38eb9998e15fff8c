"""Table maintenance: file layout and catalog entries."""

from nestlake.maintenance.layout import ball_csv_repartition, table_detail
from nestlake.maintenance.lifecycle import catalog_lifecycle

__all__ = ["ball_csv_repartition", "catalog_lifecycle", "table_detail"]
