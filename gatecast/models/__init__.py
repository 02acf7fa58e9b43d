"""Estimators, fitted models and model selection."""
