"""Spark jobs that clean, validate and aggregate data on clinicians and the services they bill."""

__version__ = "0.1.0"
