"""Training, tuning, scoring and explaining models with ``pyspark.ml``."""
