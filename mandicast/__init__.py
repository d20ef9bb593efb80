"""Spark jobs that turn raw crop prices and weather into a 7-day price forecast.

``functions`` contains column expressions, ``sources`` the readers and writers, ``operators`` the
DataFrame transformations, ``plans`` the batch jobs and ``streaming`` the streaming jobs.
"""

__version__ = "0.1.0"
