"""Scoring, ranking and prediction models trained on the app's historical data."""
