"""Output sinks: plain folders, catalog tables, and tables that are updated in place."""
