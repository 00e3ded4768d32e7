"""Regression models: feature encoding, training, tuning, persistence and scoring."""
