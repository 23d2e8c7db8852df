"""Forecasting and scoring models trained on historical data, each with holdout metrics."""
