"""Reading snapshots (Parquet, CSV files, CSV lines) and writing audit tables."""
