"""``pyspark.ml`` stages that wrap the library's models for use with pipelines, tuning and persistence."""
