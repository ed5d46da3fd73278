"""Predefined product attention queries, with reference SQL for their expected results."""
