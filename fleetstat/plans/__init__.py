"""Metric tables, reports, history and forecasting built from rentals."""
