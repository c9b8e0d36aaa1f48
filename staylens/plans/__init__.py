"""Named jobs.  Each public function takes ``(spark, base_dir)``, where
``base_dir`` holds the tables as ``<name>.parquet``, and returns a DataFrame."""
