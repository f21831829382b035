"""Training, persistence and inference for boosted regression trees."""
