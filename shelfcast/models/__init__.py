"""Forecasters trained and applied as Spark jobs."""
