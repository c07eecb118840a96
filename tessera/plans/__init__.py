"""Jobs over the project's tables: each is a function of ``(spark, data_dir)`` returning a DataFrame."""
