"""Cohorts, hourly features and outcome models for intensive-care records, on Apache Spark."""

__version__ = "0.1.0"
