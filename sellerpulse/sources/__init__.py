"""Input tables: declared schemas, Parquet and CSV readers, CSV export."""
