"""Matrix decompositions: PCA, non-negative matrix factorisation and topic modelling."""
