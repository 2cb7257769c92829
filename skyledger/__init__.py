"""Collect, clean, store and analyse hourly weather readings on Apache Spark."""
