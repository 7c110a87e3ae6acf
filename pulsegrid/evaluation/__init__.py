"""Exact, distributed evaluation metrics for classifiers and regressors."""
