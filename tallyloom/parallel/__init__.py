"""Spark utilities for running operators at scale: checkpointing, skew handling, ranking and tree aggregation."""
