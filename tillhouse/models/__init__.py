"""Statistical models trained on data lake tables."""
