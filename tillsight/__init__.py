"""Retail customer analytics on Spark: cleaning, RFM features, segments, clusters and reports."""

__version__ = "0.1.0"
