"""Prediction, forecasting, clustering and scoring models trained on trip data."""
