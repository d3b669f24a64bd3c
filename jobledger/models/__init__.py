"""Models trained on the pipeline's own data."""
