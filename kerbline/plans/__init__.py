"""Named queries: functions of (spark, inputs) that run a job or report on a dataset.

`inputs` is a directory of input tables or a `Dataset`, such as one from `Warehouse.as_dataset`.
Queries never modify their inputs. Queries that write use a temporary warehouse in scratch space
and return the data written there.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all named queries in this package, keyed by name."""
    return {
        name: function
        for module in pkgutil.iter_modules(__path__, f"{__name__}.")
        for name, function in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "inputs"]
    }
