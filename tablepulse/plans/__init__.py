"""Model orchestration: the daily run and the workspace that exposes the models to reports."""
