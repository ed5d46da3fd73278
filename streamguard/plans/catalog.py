"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from streamguard.plans.access import queries as access
from streamguard.plans.attention import queries as attention
from streamguard.plans.denylist import queries as denylist
from streamguard.plans.feeds import queries as feeds
from streamguard.plans.learning import queries as learning
from streamguard.plans.words import queries as words

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (denylist, access, feeds, attention, words, learning)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def takes_work_dir(name: str) -> bool:
    """Return whether a query takes a `work_dir` for tables or checkpoints that a later run can resume from."""
    return "work_dir" in inspect.signature(QUERIES[name]).parameters
