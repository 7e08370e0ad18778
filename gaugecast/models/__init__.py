"""Forecasting models that are fitted, tuned and scored across many series in parallel."""
