"""Built-in queries on the raw feeds, with reference SQL for their expected results."""
