"""Predefined denylist queries, with reference SQL for their expected results."""
