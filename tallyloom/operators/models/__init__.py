"""Supervised models. Each has a ``transform`` that adds its predictions to a feature table."""
