"""Machine learning jobs. Each trains on Spark, excludes held-out rows from training, and is deterministic."""
