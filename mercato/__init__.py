"""Marketplace data cleaning and analytics on Spark."""
