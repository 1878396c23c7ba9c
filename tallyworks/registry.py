"""Registry of built-in queries: the public functions of the ``queries`` modules, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.activity import queries as activity
from tallyworks.plans.baskets import queries as baskets
from tallyworks.plans.ingest import queries as ingest
from tallyworks.plans.lists import queries as lists
from tallyworks.plans.models import queries as models
from tallyworks.plans.retail import queries as retail
from tallyworks.streaming import queries as streams

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (retail, baskets, models, activity, lists, ingest, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
