"""Vibration forecasting for anomaly detection, and boosted trees for remaining useful life."""
