"""CSV ingestion and data profiling ahead of model training."""
