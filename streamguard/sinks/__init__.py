"""Output sinks.

A sink is any `foreachBatch` function, taking a batch DataFrame and its batch ID. It must consume every
row, because a stateful query commits its state only as the rows are consumed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

Sink = Callable[[DataFrame, int], None]
