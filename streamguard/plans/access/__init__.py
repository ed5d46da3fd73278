"""Predefined access rate and identity queries, with reference SQL for their expected results."""
