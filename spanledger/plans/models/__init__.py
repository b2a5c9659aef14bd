"""Statistical models trained on warehouse tables."""
