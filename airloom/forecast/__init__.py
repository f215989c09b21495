"""Ozone forecasting: training examples, models, the model store, scoring and evaluation."""
