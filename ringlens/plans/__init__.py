"""Jobs of (spark, data_dir): read a data folder's tables and run operators."""
