"""End-to-end jobs per data set; each ``<name>_job(spark, data_dir)`` returns a DataFrame."""
