"""Ingest, clean, validate and publish form data from a mosquito field study with Apache Spark."""

__version__ = "0.1.0"
