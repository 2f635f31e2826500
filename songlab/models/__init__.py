"""Genre classifiers on Spark ML: feature encoding, grid search, scoring and storage."""
