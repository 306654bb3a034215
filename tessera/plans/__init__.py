"""Named jobs over the project tables. Each takes ``(spark, data_dir)``, where
``data_dir`` holds one Parquet file per table, and returns a DataFrame. Where SQL
can state a job's result exactly, the SQL sits beside the job as a constant
(written for DuckDB over views named after the tables) and the tests compare
the two."""
