"""Spark jobs for hourly traffic counts and weather data: load, store, query, profile, train and score."""

__version__ = "0.1.0"
