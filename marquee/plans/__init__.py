"""End-to-end jobs. Each public job takes ``(spark, data_dir)``, reads the
service's tables under ``data_dir`` and returns the result DataFrame."""
