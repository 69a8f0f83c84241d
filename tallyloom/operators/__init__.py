"""DataFrame-in, DataFrame-out operators, independent of storage paths and table names."""
