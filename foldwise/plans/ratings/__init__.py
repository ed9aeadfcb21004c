"""Movie rating jobs: ingestion, splits, recommenders and their evaluation."""
