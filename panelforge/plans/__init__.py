"""Jobs over the raw panel, each a function of ``(spark, data_dir)`` returning a DataFrame."""
