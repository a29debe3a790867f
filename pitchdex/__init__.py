"""Crawl, clean, enrich, index and search a wiki with Spark."""

__version__ = "0.1.0"
