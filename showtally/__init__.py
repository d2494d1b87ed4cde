"""Scheduling and box-office analytics for a cinema chain, built on Apache Spark."""

__version__ = "0.1.0"
