"""Built-in word count queries, with reference SQL for their expected results."""
