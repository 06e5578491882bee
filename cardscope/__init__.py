"""Spark jobs that compute per-card features and loyalty scores from purchase logs."""

__version__ = "0.1.0"
