"""Sources and sinks: files by path (text, CSV, ORC, Parquet, GeoJSON) and catalog
tables (managed, external, partitioned, bucketed, CTAS, databases, reports)."""
