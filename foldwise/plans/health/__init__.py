"""Health survey jobs: data preparation, classification and message validation."""
