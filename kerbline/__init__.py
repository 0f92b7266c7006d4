"""Kerbline: profile, clean, enrich and model trip records on Spark."""

__version__ = "0.1.0"
