"""Training, tuning and inference for classifiers and rating models."""
