"""Raw data sources: schemas, readers and the base DataFrames for reports."""
