"""Dropout-risk features, models and monitoring for student cohorts, as Spark jobs."""

__version__ = "0.1.0"
