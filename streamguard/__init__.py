"""Denylist filtering, rate limiting and product attention analytics on Apache Spark."""
