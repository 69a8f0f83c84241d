"""Clustering and density estimation."""
