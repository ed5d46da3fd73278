"""Built-in queries that train models."""
