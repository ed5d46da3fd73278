"""Structured Streaming jobs. Each `start_` function takes raw streams and sinks, and returns a running `Job`."""
