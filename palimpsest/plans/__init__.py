"""Jobs.  Each public job takes ``(spark, base_dir, ...)``, where
``base_dir`` holds the wiki tables, and returns a DataFrame."""
