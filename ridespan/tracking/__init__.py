"""Hyperparameter searches and their tracking data: runs, trials and model manifests."""
