"""Spark jobs that split data, train recommenders and classifiers, and score batches and streams."""

__version__ = "0.1.0"
